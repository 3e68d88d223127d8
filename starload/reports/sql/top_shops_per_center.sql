-- The ten best customers of each centre and quarter.
WITH sales AS (
  SELECT o.dist_center_id, date_trunc('quarter', o.order_date)::DATE AS order_quarter,
         o.distributor_shop_id, d.shop_name, count(*) AS order_count,
         coalesce(sum(o.net_sales), 0)::DECIMAL(29, 4) AS net_sales
  FROM shop_orders o JOIN distributor_shops d ON d.id = o.distributor_shop_id
  WHERE o.dist_center_id IS NOT NULL AND o.order_date IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT dist_center_id, order_quarter,
       (row_number() OVER (w ORDER BY net_sales DESC, distributor_shop_id))::INT AS sales_rank,
       distributor_shop_id, shop_name, order_count, net_sales,
       if(sum(net_sales) OVER w > 0, net_sales::DOUBLE / sum(net_sales) OVER w, NULL) AS sales_share
FROM sales
WINDOW w AS (PARTITION BY dist_center_id, order_quarter)
QUALIFY sales_rank <= 10
