-- The derived shop attributes before and after an upsert.
WITH signed_codes AS (
  SELECT lower(rtrim(s.shop_code, ' ')) AS code, min(greatest(s.synced_at, u.synced_at)) AS since
  FROM shops s
  JOIN app_users u ON lower(rtrim(u.national_id, ' ')) = lower(rtrim(s.national_id, ' '))
  GROUP BY 1
), states AS (
  SELECT s.id AS shop_id, if(c.code IS NULL, 'No', 'Yes') AS sign_up,
         u.first_name || ' ' || u.last_name AS rso_name,
         CASE WHEN s.synced_at < TIMESTAMP '2025-07-01'
              THEN if(c.since < TIMESTAMP '2025-07-01', 'Yes', 'No') END AS old_sign_up,
         CASE WHEN s.synced_at < TIMESTAMP '2025-07-01' AND u.synced_at < TIMESTAMP '2025-07-01'
              THEN u.first_name || ' ' || u.last_name END AS old_rso_name
  FROM shops s
  LEFT JOIN app_users u ON u.id = s.rso_id
  LEFT JOIN signed_codes c ON c.code = lower(rtrim(s.shop_code, ' '))
)
SELECT *, CASE WHEN old_sign_up IS NULL THEN 'inserted'
               WHEN old_sign_up <> sign_up OR old_rso_name IS DISTINCT FROM rso_name THEN 'updated'
               ELSE 'unchanged' END AS merge_action
FROM states
