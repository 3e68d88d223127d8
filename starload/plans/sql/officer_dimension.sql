-- The sales officer dimension after two runs.
WITH runs AS (
  SELECT * FROM (VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-07-01'),
                        (2, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')
  ) r(load_run, opens, cutoff)
), officers AS (
  SELECT u.*, greatest(u.synced_at, g.granted_at) AS loadable_at
  FROM app_users u
  JOIN (SELECT user_id, min(synced_at) AS granted_at FROM user_roles WHERE role_id = 4 GROUP BY 1) g
    ON g.user_id = u.id
)
SELECT id AS user_id, first_name, last_name, user_name, national_id, created_date AS signup_date,
       strftime(created_date, '%Y%m%d') AS signup_date_key, last_login AS last_login_date, load_run
FROM officers JOIN runs ON loadable_at >= opens AND loadable_at < cutoff
