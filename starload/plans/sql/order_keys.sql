-- The surrogate keys that three runs give the orders.
WITH loaded AS (
  SELECT id AS shop_order_id,
         CASE WHEN synced_at < TIMESTAMP '2025-01-01' THEN 1
              WHEN synced_at < TIMESTAMP '2025-07-01' THEN 2 ELSE 3 END AS load_run
  FROM shop_orders
)
SELECT *, row_number() OVER (ORDER BY load_run, shop_order_id) AS shop_order_key
FROM loaded
