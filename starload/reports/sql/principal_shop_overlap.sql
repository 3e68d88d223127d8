-- The master shops that each pair of principals has in common.
WITH centers AS (
  SELECT c.id, c.dist_center_name, c.principal_id, d.distributor_name, d.city, p.principal_name
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
  WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
), reach AS (
  SELECT c.principal_id, o.shop_id, count(*) OVER (PARTITION BY c.principal_id) AS shops
  FROM shop_orders o JOIN centers c ON c.id = o.dist_center_id JOIN shops s ON s.id = o.shop_id
  GROUP BY 1, 2
)
SELECT a.principal_id AS principal_a, b.principal_id AS principal_b, a.shops AS shops_a,
       b.shops AS shops_b, count(*) AS shared_shops,
       count(*) / (a.shops + b.shops - count(*)) AS overlap
FROM reach a JOIN reach b ON a.shop_id = b.shop_id AND a.principal_id < b.principal_id
GROUP BY 1, 2, 3, 4
