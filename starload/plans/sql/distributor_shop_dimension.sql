-- The distributor shop dimension after two runs without repair.
WITH runs AS (
  SELECT * FROM (VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-07-01'),
                        (2, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')
  ) r(load_run, opens, cutoff)
), centers AS (
  SELECT c.id, c.dist_center_name, c.principal_id, d.distributor_name, d.city, p.principal_name,
         greatest(c.synced_at, d.synced_at, p.synced_at) AS loadable_at
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
  WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
), officers AS (
  SELECT u.*, greatest(u.synced_at, g.granted_at) AS loadable_at
  FROM app_users u
  JOIN (SELECT user_id, min(synced_at) AS granted_at FROM user_roles WHERE role_id = 4 GROUP BY 1) g
    ON g.user_id = u.id
), center_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM centers JOIN runs ON loadable_at >= opens AND loadable_at < cutoff
), shop_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM shops JOIN runs ON synced_at >= opens AND synced_at < cutoff
), record_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM distributor_shops JOIN runs ON synced_at >= opens AND synced_at < cutoff
)
SELECT k.key AS distributor_shop_key, d.id AS distributor_shop_id, c.key AS dist_center_key,
       d.shop_code, d.shop_name, s.key AS shop_key,
       CASE WHEN u.loadable_at < r.cutoff THEN u.first_name || ' ' || u.last_name END AS rso_name,
       c.id AS dist_center_id, s.id AS shop_id, k.load_run
FROM distributor_shops d
JOIN record_keys k ON k.id = d.id
JOIN runs r ON r.load_run = k.load_run
LEFT JOIN center_keys c ON c.id = d.dist_center_id AND c.load_run <= k.load_run
LEFT JOIN shop_keys s ON s.id = d.shop_id AND s.load_run <= k.load_run
LEFT JOIN officers u ON u.id = d.induction_rso_id
