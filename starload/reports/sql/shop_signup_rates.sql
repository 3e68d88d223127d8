-- Signed-up shops by area and category.
WITH owned AS (
  SELECT lower(rtrim(shop_code, ' ')) AS code, lower(rtrim(national_id, ' ')) AS owner
  FROM shops
  WHERE lower(rtrim(national_id, ' ')) IN (SELECT lower(rtrim(national_id, ' ')) FROM app_users)
), flagged AS (
  SELECT lower(rtrim(area, ' ')) AS area, lower(rtrim(shop_category, ' ')) AS category,
         coalesce(lower(rtrim(shop_code, ' ')) IN (SELECT code FROM owned), false) AS signed,
         coalesce(lower(rtrim(shop_code, ' ')) IN (
           SELECT code FROM owned WHERE owner NOT IN ('', 'n000-000000-0')), false) AS genuine,
         unnest(['area_category', 'area', 'category', 'total']) AS breakdown
  FROM shops
)
SELECT breakdown, if(breakdown LIKE 'area%', area, NULL) AS area,
       if(breakdown LIKE '%category', category, NULL) AS shop_category, count(*) AS shop_count,
       count(*) FILTER (signed) AS signed_up,
       count(*) FILTER (signed AND NOT genuine) AS placeholder_only,
       count(*) FILTER (signed) / count(*) AS signup_rate
FROM flagged
GROUP BY 1, 2, 3
