-- The different codes of shops whose owner has an account.
SELECT DISTINCT lower(rtrim(s.shop_code, ' ')) AS shop_code
FROM shops s
JOIN app_users u ON lower(rtrim(u.national_id, ' ')) = lower(rtrim(s.national_id, ' '))
