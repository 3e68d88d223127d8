-- Sales by principal, distributor, centre and month, with subtotals.
WITH centers AS (
  SELECT c.id, c.dist_center_name, c.principal_id, d.distributor_name, d.city, p.principal_name
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
  WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
), placed AS (
  SELECT lower(rtrim(c.principal_name, ' ')) AS principal_name,
         lower(rtrim(c.distributor_name, ' ')) AS distributor_name, c.id AS dist_center_id,
         date_trunc('month', o.order_date)::DATE AS order_month, o.shop_id, o.net_sales,
         o.original_net_sales, unnest([0, 1, 2, 3, 4]) AS depth
  FROM shop_orders o LEFT JOIN centers c ON c.id = o.dist_center_id
)
SELECT depth, if(depth >= 1, principal_name, NULL) AS principal_name,
       if(depth >= 2, distributor_name, NULL) AS distributor_name,
       if(depth >= 3, dist_center_id, NULL) AS dist_center_id,
       if(depth >= 4, order_month, NULL) AS order_month,
       count(*) AS order_count, count(DISTINCT shop_id) AS shop_count,
       coalesce(sum(net_sales), 0)::DECIMAL(29, 4) AS net_sales,
       coalesce(sum(original_net_sales), 0)::DECIMAL(29, 4) AS original_net_sales
FROM placed
GROUP BY 1, 2, 3, 4, 5
