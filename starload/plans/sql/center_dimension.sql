-- The centre dimension after two runs.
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
)
SELECT row_number() OVER (ORDER BY load_run, id) AS dist_center_key, id AS dist_center_id,
       dist_center_name, distributor_name, city, principal_name, load_run
FROM centers JOIN runs ON loadable_at >= opens AND loadable_at < cutoff
