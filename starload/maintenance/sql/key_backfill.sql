-- The links of each order after two runs and a backfill, and the keys that it gained.
WITH centers AS (
  SELECT c.id, c.dist_center_name, c.principal_id, d.distributor_name, d.city, p.principal_name,
         greatest(c.synced_at, d.synced_at, p.synced_at) AS loadable_at
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
  WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
)
SELECT o.id AS shop_order_id, d.id AS distributor_shop_id, c.id AS dist_center_id, s.id AS shop_id,
       o.net_sales,
       CASE WHEN o.synced_at >= TIMESTAMP '2025-07-01' THEN 0
            ELSE if(d.synced_at >= TIMESTAMP '2025-07-01', 1, 0)
               + if(c.loadable_at >= TIMESTAMP '2025-07-01', 1, 0)
               + if(s.synced_at >= TIMESTAMP '2025-07-01', 1, 0) END AS keys_filled
FROM shop_orders o
LEFT JOIN distributor_shops d ON d.id = o.distributor_shop_id
LEFT JOIN centers c ON c.id = o.dist_center_id
LEFT JOIN shops s ON s.id = o.shop_id
