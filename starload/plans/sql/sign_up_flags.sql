-- The signed-up flag of each shop.
WITH signed_codes AS (
  SELECT DISTINCT lower(rtrim(s.shop_code, ' ')) AS code
  FROM shops s
  JOIN app_users u ON lower(rtrim(u.national_id, ' ')) = lower(rtrim(s.national_id, ' '))
)
SELECT s.id AS shop_id, if(c.code IS NULL, 'No', 'Yes') AS sign_up
FROM shops s LEFT JOIN signed_codes c ON c.code = lower(rtrim(s.shop_code, ' '))
