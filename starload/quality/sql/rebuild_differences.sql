-- What three refreshes have frozen that a single one from the edited source would store otherwise.
WITH first_run AS (
  SELECT TIMESTAMP '2025-07-01' AS cutoff
), centers AS (
  SELECT c.id, greatest(c.synced_at, d.synced_at, p.synced_at) AS loadable_at
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
  WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
), officers AS (
  SELECT u.id, u.first_name || ' ' || u.last_name AS name,
         greatest(u.synced_at, g.granted_at) AS loadable_at
  FROM app_users u
  JOIN (SELECT user_id, min(synced_at) AS granted_at FROM user_roles WHERE role_id = 4 GROUP BY 1) g
    ON g.user_id = u.id
), agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name,
         greatest(u.synced_at, c.synced_at) AS loadable_at
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), links AS (
  SELECT d.id, (SELECT s.id FROM shops s WHERE s.id = d.shop_id) AS first_shop,
         (SELECT s.id FROM shops s WHERE s.id = if(e.id IS NULL, d.shop_id, e.shop_id)) AS last_shop
  FROM distributor_shops d
  LEFT JOIN shop_link_changes e ON e.distributor_shop_id = d.id
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY e.changed_at DESC, e.id DESC) = 1
), payments AS (
  SELECT t.id, t.shop_order_id, t.amount, b.badge, t.order_status AS first_status,
         if(e.id IS NULL, t.order_status, e.order_status) AS last_status,
         if(lower(rtrim(t.order_status, ' ')) = 'paid',
            if(greatest(t.synced_at, o.synced_at, b.known_at) < (FROM first_run), 1, 2), 3) AS run
  FROM shop_order_transactions t
  JOIN shop_orders o ON o.id = t.shop_order_id
  JOIN (SELECT badge, min(loadable_at) AS known_at FROM agents GROUP BY 1) b
    ON b.badge = lower(rtrim(t.delivery_qr_code, ' '))
  LEFT JOIN payment_status_changes e ON e.shop_transaction_id = t.id
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY e.changed_at DESC, e.id DESC) = 1
), loaded_payments AS (
  SELECT p.id, p.run, p.shop_order_id, p.amount, if(run < 3, first_status, last_status) AS status,
         min(a.name) AS name
  FROM payments p JOIN agents a USING (badge)
  WHERE CASE run WHEN 1 THEN a.loadable_at < (FROM first_run) WHEN 2 THEN true
        ELSE lower(rtrim(last_status, ' ')) = 'paid' END
  GROUP BY 1, 2, 3, 4, 5, lower(rtrim(a.name, ' '))
), rebuilt_payments AS (
  SELECT p.id, last_status AS status, min(a.name) AS name
  FROM payments p JOIN agents a USING (badge)
  WHERE lower(rtrim(last_status, ' ')) = 'paid'
  GROUP BY 1, 2, lower(rtrim(a.name, ' '))
), signed_codes AS (
  SELECT lower(rtrim(s.shop_code, ' ')) AS code, min(greatest(s.synced_at, u.synced_at)) AS since
  FROM shops s
  JOIN app_users u ON lower(rtrim(u.national_id, ' ')) = lower(rtrim(s.national_id, ' '))
  GROUP BY 1
), changes(table_name, source_id, changed_columns) AS (
  SELECT 'dim_shop', s.id, concat_ws(',',
           if(u.synced_at >= cutoff AND u.first_name || u.last_name IS NOT NULL, 'rso_name', NULL),
           if(c.since >= cutoff, 'sign_up', NULL))
  FROM shops s JOIN first_run ON s.synced_at < cutoff
  LEFT JOIN app_users u ON u.id = s.rso_id
  LEFT JOIN signed_codes c ON c.code = lower(rtrim(s.shop_code, ' '))
  UNION ALL
  SELECT 'dim_distributor_shop', d.id, concat_ws(',',
           if(c.loadable_at >= cutoff, 'dist_center_key', NULL),
           if(u.loadable_at >= cutoff AND u.name IS NOT NULL, 'rso_name', NULL),
           if(last_shop IS NULL AND first_shop IS NOT NULL, 'shop_key', NULL))
  FROM distributor_shops d JOIN links USING (id) LEFT JOIN first_run ON d.synced_at < cutoff
  LEFT JOIN centers c ON c.id = d.dist_center_id
  LEFT JOIN officers u ON u.id = d.induction_rso_id
  UNION ALL
  SELECT 'fact_shop_orders', o.id, concat_ws(',',
           if(c.loadable_at >= cutoff, 'dist_center_key', NULL),
           if(d.synced_at >= cutoff, 'distributor_shop_key', NULL),
           if(s.synced_at >= cutoff, 'shop_key', NULL))
  FROM shop_orders o JOIN first_run ON o.synced_at < cutoff
  LEFT JOIN centers c ON c.id = o.dist_center_id
  LEFT JOIN distributor_shops d ON d.id = o.distributor_shop_id
  LEFT JOIN shops s ON s.id = o.shop_id
)
SELECT table_name, source_id, NULL::VARCHAR AS agent_name, 'changed' AS difference, changed_columns
FROM changes WHERE changed_columns != ''
UNION ALL
SELECT 'fact_shop_transactions', coalesce(o.id, n.id), coalesce(o.name, n.name),
       CASE WHEN n.id IS NULL THEN 'only_old' WHEN o.id IS NULL THEN 'only_new' ELSE 'changed' END,
       if(o.id = n.id, 'transaction_status', NULL)
FROM loaded_payments o
FULL JOIN rebuilt_payments n ON n.id = o.id AND n.name IS NOT DISTINCT FROM o.name
WHERE o.status IS DISTINCT FROM n.status
