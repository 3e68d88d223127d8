-- Null, orphaned and early values of every foreign key.
WITH declared AS (
  SELECT * FROM (VALUES
    (1, 'dist_centers', 'distributor_id'),
    (2, 'dist_centers', 'principal_id'),
    (3, 'app_users', 'dist_center_id'),
    (4, 'user_roles', 'user_id'),
    (5, 'shops', 'rso_id'),
    (6, 'distributor_shops', 'shop_id'),
    (7, 'distributor_shops', 'dist_center_id'),
    (8, 'distributor_shops', 'induction_rso_id'),
    (9, 'shop_orders', 'distributor_shop_id'),
    (10, 'shop_orders', 'dist_center_id'),
    (11, 'shop_orders', 'shop_id'),
    (12, 'shop_orders', 'delivery_agent_id'),
    (13, 'shop_order_transactions', 'shop_order_id')
  ) d(link, child_table, child_column)
), followed(link, target, arrived, parent_arrived) AS (
  SELECT 1, c.distributor_id, c.synced_at, p.synced_at
  FROM dist_centers c LEFT JOIN distributors p ON p.id = c.distributor_id
  UNION ALL
  SELECT 2, c.principal_id, c.synced_at, p.synced_at
  FROM dist_centers c LEFT JOIN brand_principals p ON p.id = c.principal_id
  UNION ALL
  SELECT 3, c.dist_center_id, c.synced_at, p.synced_at
  FROM app_users c LEFT JOIN dist_centers p ON p.id = c.dist_center_id
  UNION ALL
  SELECT 4, c.user_id, c.synced_at, p.synced_at
  FROM user_roles c LEFT JOIN app_users p ON p.id = c.user_id
  UNION ALL
  SELECT 5, c.rso_id, c.synced_at, p.synced_at
  FROM shops c LEFT JOIN app_users p ON p.id = c.rso_id
  UNION ALL
  SELECT 6, c.shop_id, c.synced_at, p.synced_at
  FROM distributor_shops c LEFT JOIN shops p ON p.id = c.shop_id
  UNION ALL
  SELECT 7, c.dist_center_id, c.synced_at, p.synced_at
  FROM distributor_shops c LEFT JOIN dist_centers p ON p.id = c.dist_center_id
  UNION ALL
  SELECT 8, c.induction_rso_id, c.synced_at, p.synced_at
  FROM distributor_shops c LEFT JOIN app_users p ON p.id = c.induction_rso_id
  UNION ALL
  SELECT 9, c.distributor_shop_id, c.synced_at, p.synced_at
  FROM shop_orders c LEFT JOIN distributor_shops p ON p.id = c.distributor_shop_id
  UNION ALL
  SELECT 10, c.dist_center_id, c.synced_at, p.synced_at
  FROM shop_orders c LEFT JOIN dist_centers p ON p.id = c.dist_center_id
  UNION ALL
  SELECT 11, c.shop_id, c.synced_at, p.synced_at
  FROM shop_orders c LEFT JOIN shops p ON p.id = c.shop_id
  UNION ALL
  SELECT 12, c.delivery_agent_id, c.synced_at, p.synced_at
  FROM shop_orders c LEFT JOIN app_users p ON p.id = c.delivery_agent_id
  UNION ALL
  SELECT 13, c.shop_order_id, c.synced_at, p.synced_at
  FROM shop_order_transactions c LEFT JOIN shop_orders p ON p.id = c.shop_order_id
)
SELECT child_table, child_column, count(arrived) AS child_rows,
       count(arrived) - count(target) AS null_rows,
       count(target) FILTER (parent_arrived IS NULL) AS orphan_rows,
       count(DISTINCT target) FILTER (parent_arrived IS NULL) AS orphan_ids,
       count(*) FILTER (parent_arrived > arrived) AS early_rows
FROM declared LEFT JOIN followed USING (link)
GROUP BY 1, 2
