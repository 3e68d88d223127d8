-- The centres and days that get a forecast, and what each in fact sold.
WITH days AS (
  SELECT dist_center_id, DATE '2025-12-01' + unnest(range(28))::INT AS sales_date
  FROM (SELECT DISTINCT dist_center_id FROM shop_orders WHERE order_date < TIMESTAMP '2025-12-01')
  WHERE dist_center_id IS NOT NULL
)
SELECT d.*, coalesce(sum(o.net_sales), 0)::DECIMAL(29, 4) AS actual_sales
FROM days d
LEFT JOIN shop_orders o ON o.dist_center_id = d.dist_center_id AND o.order_date::DATE = d.sales_date
GROUP BY 1, 2
