-- The delivery service of each centre and month.
WITH grouped AS (
  SELECT dist_center_id, date_trunc('month', order_date)::DATE AS order_month,
         count(*) AS order_count,
         count(*) FILTER (order_delivery_date IS NULL) AS undelivered,
         count(*) FILTER (order_delivery_date < order_date) AS misdated,
         count(*) FILTER (order_delivery_date >= order_date) AS delivered,
         list_sort(list((epoch_us(order_delivery_date) - epoch_us(order_date)) // 60000000)
                   FILTER (order_delivery_date >= order_date)) AS leads,
         sum(net_sales) FILTER (original_net_sales IS NOT NULL) AS kept,
         sum(original_net_sales) FILTER (net_sales IS NOT NULL) AS ordered
  FROM shop_orders WHERE order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT * EXCLUDE (leads, kept, ordered), leads[(delivered + 1) // 2] AS median_minutes,
       leads[(9 * delivered + 9) // 10] AS p90_minutes,
       if(ordered > 0, kept::DOUBLE / ordered, NULL) AS fill_rate
FROM grouped
