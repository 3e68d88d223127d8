-- The unbroken daily sales of each centre, with trailing totals.
WITH days AS (
  SELECT dist_center_id,
         unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE
           AS sales_date
  FROM shop_orders WHERE dist_center_id IS NOT NULL
  GROUP BY 1
), daily AS (
  SELECT d.dist_center_id, d.sales_date, count(o.id) AS order_count,
         coalesce(sum(o.net_sales), 0)::DECIMAL(29, 4) AS net_sales
  FROM days d
  LEFT JOIN shop_orders o ON o.dist_center_id = d.dist_center_id AND o.order_date::DATE = sales_date
  GROUP BY 1, 2
)
SELECT *, (sum(net_sales) OVER (w ROWS 6 PRECEDING))::DECIMAL(29, 4) AS sales_7d,
       coalesce(sum(net_sales) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)
         ::DECIMAL(29, 4) AS sales_previous_7d,
       (sum(net_sales) OVER (PARTITION BY dist_center_id, date_trunc('month', sales_date)
                             ORDER BY sales_date))::DECIMAL(29, 4) AS month_to_date
FROM daily
WINDOW w AS (PARTITION BY dist_center_id ORDER BY sales_date)
