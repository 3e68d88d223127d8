-- Every shop and whether its code is a signed-up one.
WITH signed_codes AS (
  SELECT DISTINCT lower(rtrim(s.shop_code, ' ')) AS code
  FROM shops s
  JOIN app_users u ON lower(rtrim(u.national_id, ' ')) = lower(rtrim(s.national_id, ' '))
)
SELECT s.id, s.shop_code, c.code IS NOT NULL AS signed_up
FROM shops s LEFT JOIN signed_codes c ON c.code = lower(rtrim(s.shop_code, ' '))
