-- How late orders and payments were, per day of arrival.
WITH arrivals AS (
  SELECT 'shop_orders' AS table_name, id, synced_at::DATE AS sync_date,
         epoch_us(synced_at) - epoch_us(order_date) AS lag_us
  FROM shop_orders
  UNION
  SELECT 'shop_order_transactions', id, synced_at::DATE,
         epoch_us(synced_at) - epoch_us(created_date)
  FROM shop_order_transactions
), marked AS (
  SELECT *, max(id) OVER (PARTITION BY table_name ORDER BY sync_date
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS high_id
  FROM arrivals
)
SELECT table_name, sync_date, count(*) AS row_count, count(*) - count(lag_us) AS undated_rows,
       count(*) FILTER (lag_us > 24 * 3600e6) AS over_one_day,
       count(*) FILTER (lag_us > 720 * 3600e6) AS over_thirty_days,
       floor(max(lag_us) * 0.000001)::BIGINT AS max_lag_seconds,
       count(*) FILTER (id < high_id) AS below_high_id
FROM marked
GROUP BY 1, 2
