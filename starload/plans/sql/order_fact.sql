-- The order fact after two runs.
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
), center_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM centers JOIN runs ON loadable_at >= opens AND loadable_at < cutoff
), shop_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM shops JOIN runs ON synced_at >= opens AND synced_at < cutoff
), record_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM distributor_shops JOIN runs ON synced_at >= opens AND synced_at < cutoff
), order_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM shop_orders JOIN runs ON synced_at >= opens AND synced_at < cutoff
)
SELECT k.key AS shop_order_key, o.id AS shop_order_id, d.key AS distributor_shop_key,
       c.key AS dist_center_key, s.key AS shop_key, o.delivery_agent_id, o.delivery_agent_name,
       o.order_date, o.order_delivery_date, o.net_sales, o.original_net_sales, o.invoice_number,
       o.platform_invoice_number AS distributor_invoice_number, o.order_amount_to_pay,
       o.amount_paid, o.order_status, d.id AS distributor_shop_id, c.id AS dist_center_id,
       s.id AS shop_id, k.load_run
FROM shop_orders o
JOIN order_keys k ON k.id = o.id
LEFT JOIN record_keys d ON d.id = o.distributor_shop_id AND d.load_run <= k.load_run
LEFT JOIN center_keys c ON c.id = o.dist_center_id AND c.load_run <= k.load_run
LEFT JOIN shop_keys s ON s.id = o.shop_id AND s.load_run <= k.load_run
