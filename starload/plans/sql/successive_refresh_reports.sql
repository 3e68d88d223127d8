-- The rows that each step affects in two refreshes by arrival and two more with edits applied.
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
), agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name,
         greatest(u.synced_at, c.synced_at) AS loadable_at
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), current_links AS (
  SELECT d.id, CASE WHEN e.id IS NULL THEN d.shop_id ELSE e.shop_id END AS shop_id
  FROM distributor_shops d
  LEFT JOIN shop_link_changes e ON e.distributor_shop_id = d.id
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY e.changed_at DESC, e.id DESC) = 1
), payments AS (
  SELECT t.id, lower(rtrim(t.delivery_qr_code, ' ')) AS badge,
         greatest(t.synced_at, o.synced_at, b.known_at) AS loadable_at,
         lower(rtrim(t.order_status, ' ')) = 'paid' AS paid_at_first,
         lower(rtrim(if(e.id IS NULL, t.order_status, e.order_status), ' ')) = 'paid' AS paid_now
  FROM shop_order_transactions t
  JOIN shop_orders o ON o.id = t.shop_order_id
  JOIN (SELECT badge, min(loadable_at) AS known_at FROM agents GROUP BY 1) b
    ON b.badge = lower(rtrim(t.delivery_qr_code, ' '))
  LEFT JOIN payment_status_changes e ON e.shop_transaction_id = t.id
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY e.changed_at DESC, e.id DESC) = 1
), payment_rows AS (
  SELECT DISTINCT if(p.paid_at_first, r.load_run, 3) AS load_run, p.id, lower(rtrim(a.name, ' '))
  FROM payments p
  JOIN runs r ON p.loadable_at >= r.opens AND p.loadable_at < r.cutoff
  JOIN agents a USING (badge)
  WHERE if(p.paid_at_first, a.loadable_at < r.cutoff, p.paid_now)
), arrivals AS (
  SELECT 1 AS step, loadable_at FROM centers
  UNION ALL SELECT 2, loadable_at FROM officers
  UNION ALL SELECT 3, loadable_at FROM agents
  UNION ALL SELECT 4, synced_at FROM shops
  UNION ALL SELECT 5, synced_at FROM distributor_shops
  UNION ALL SELECT 7, synced_at FROM shop_orders
), affected AS (
  SELECT load_run, step FROM arrivals JOIN runs ON loadable_at >= opens AND loadable_at < cutoff
  UNION ALL
  SELECT 2, 6 FROM distributor_shops d JOIN shops s ON s.id = d.shop_id
  WHERE d.synced_at < TIMESTAMP '2025-07-01' AND s.synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 3, 6 FROM distributor_shops d JOIN current_links l USING (id)
  WHERE l.shop_id IN (SELECT id FROM shops) AND l.shop_id IS DISTINCT FROM d.shop_id
  UNION ALL
  SELECT load_run, 8 FROM payment_rows
), steps AS (
  SELECT unnest([1, 2, 3, 4]) AS load_run, *
  FROM (VALUES (1, 'dim_dist_center'), (2, 'dim_user'), (3, 'dim_delivery_agent'), (4, 'dim_shop'),
               (5, 'dim_distributor_shop'), (6, 'dim_distributor_shop'), (7, 'fact_shop_orders'),
               (8, 'fact_shop_transactions')) s(step, table_name)
)
SELECT s.load_run, s.step, s.table_name,
       CASE WHEN count(a.step) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       count(a.step) AS rows_affected
FROM steps s
LEFT JOIN affected a ON a.load_run = s.load_run AND a.step = s.step
GROUP BY 1, 2, 3
