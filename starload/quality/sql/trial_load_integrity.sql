-- The rows that each constraint covers in a sound first load.
WITH centers AS (
  SELECT c.id, c.dist_center_name, c.principal_id, d.distributor_name, d.city, p.principal_name
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
  WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
), officers AS (
  SELECT u.*
  FROM app_users u
  JOIN (SELECT DISTINCT user_id FROM user_roles WHERE role_id = 4) g
    ON g.user_id = u.id
), agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), payment_rows AS (
  SELECT DISTINCT p.id, lower(rtrim(a.name, ' '))
  FROM paid p JOIN shop_orders o ON o.id = p.shop_order_id JOIN agents a USING (badge)
), checked(table_name, rules, rows_checked) AS (
  SELECT 'dim_dist_center', ['unique rows', 'unique dist_center_key'], count(*) FROM centers
  UNION ALL SELECT 'dim_user', ['unique rows'], count(*) FROM officers
  UNION ALL SELECT 'dim_delivery_agent', ['unique rows'], count(*) FROM agents
  UNION ALL SELECT 'dim_shop', ['unique rows', 'unique shop_key'], count(*) FROM shops
  UNION ALL SELECT 'dim_distributor_shop', ['unique rows', 'unique distributor_shop_key'], count(*)
    FROM distributor_shops
  UNION ALL SELECT 'dim_distributor_shop', ['known dist_center_key'], count(*)
    FROM distributor_shops WHERE dist_center_id IN (SELECT id FROM centers)
  UNION ALL SELECT 'dim_distributor_shop', ['known shop_key'], count(*)
    FROM distributor_shops WHERE shop_id IN (SELECT id FROM shops)
  UNION ALL SELECT 'fact_shop_orders', ['unique rows', 'unique shop_order_key'], count(*)
    FROM shop_orders
  UNION ALL SELECT 'fact_shop_orders', ['known distributor_shop_key'], count(*)
    FROM shop_orders WHERE distributor_shop_id IN (SELECT id FROM distributor_shops)
  UNION ALL SELECT 'fact_shop_orders', ['known dist_center_key'], count(*)
    FROM shop_orders WHERE dist_center_id IN (SELECT id FROM centers)
  UNION ALL SELECT 'fact_shop_orders', ['known shop_key'], count(*)
    FROM shop_orders WHERE shop_id IN (SELECT id FROM shops)
  UNION ALL SELECT 'fact_shop_transactions', ['unique rows', 'known shop_order_key'], count(*)
    FROM payment_rows
)
SELECT table_name, unnest(rules) AS rule, rows_checked, 0::BIGINT AS violations
FROM checked
