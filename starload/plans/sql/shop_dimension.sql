-- The shop dimension after two runs.
WITH runs AS (
  SELECT * FROM (VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-07-01'),
                        (2, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')
  ) r(load_run, opens, cutoff)
), signed_codes AS (
  SELECT lower(rtrim(s.shop_code, ' ')) AS code, min(greatest(s.synced_at, u.synced_at)) AS since
  FROM shops s
  JOIN app_users u ON lower(rtrim(u.national_id, ' ')) = lower(rtrim(s.national_id, ' '))
  GROUP BY 1
)
SELECT row_number() OVER (ORDER BY r.load_run, s.id) AS shop_key, s.id AS shop_id, s.shop_code,
       s.shop_name, s.national_id, s.shop_category, 0 AS sector_number,
       CASE WHEN u.synced_at < r.cutoff THEN u.first_name || ' ' || u.last_name END AS rso_name,
       s.created_date AS induction_date, s.modified_date, s.locality, s.area,
       CASE WHEN c.since < r.cutoff THEN 'Yes' ELSE 'No' END AS sign_up, s.lat, s.lon, r.load_run
FROM shops s
JOIN runs r ON s.synced_at >= r.opens AND s.synced_at < r.cutoff
LEFT JOIN app_users u ON u.id = s.rso_id
LEFT JOIN signed_codes c ON c.code = lower(rtrim(s.shop_code, ' '))
