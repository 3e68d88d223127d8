-- All master shops ranked and classed by sales.
WITH valued AS (
  SELECT s.id AS shop_id, count(o.id) AS order_count,
         coalesce(sum(o.net_sales), 0)::DECIMAL(29, 4) AS net_sales,
         (DATE '2026-01-01' - max(o.order_date)::DATE)::INT AS idle_days
  FROM shops s LEFT JOIN shop_orders o ON o.shop_id = s.id
  GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER w AS sales_rank,
         (sum(net_sales) OVER w)::DECIMAL(29, 4) AS cumulative_sales,
         sum(greatest(net_sales, 0)) OVER () AS positive
  FROM valued
  WINDOW w AS (ORDER BY net_sales DESC, shop_id)
)
SELECT * EXCLUDE (positive),
       CASE WHEN net_sales <= 0 THEN 'none'
            WHEN cumulative_sales - net_sales < 0.80 * positive THEN 'A'
            WHEN cumulative_sales - net_sales < 0.95 * positive THEN 'B' ELSE 'C' END AS value_class
FROM ranked
