-- Per table, the rows that the first run did not see.
WITH counts(table_name, new_rows) AS (
  SELECT 'brand_principals', count(*)
  FROM brand_principals WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'distributors', count(*)
  FROM distributors WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'dist_centers', count(*)
  FROM dist_centers WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'app_users', count(*)
  FROM app_users WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'user_roles', count(*)
  FROM user_roles WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'shops', count(*)
  FROM shops WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'distributor_shops', count(*)
  FROM distributor_shops WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'shop_orders', count(*)
  FROM shop_orders WHERE synced_at >= TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT 'shop_order_transactions', count(*)
  FROM shop_order_transactions WHERE synced_at >= TIMESTAMP '2025-07-01'
)
SELECT *, new_rows = 0 AS is_empty FROM counts
