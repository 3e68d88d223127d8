-- The paid payments whose order is in the order fact of the first run.
WITH paid AS (
  SELECT DISTINCT *
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), keyed AS (
  SELECT id, row_number() OVER (ORDER BY id) AS shop_order_key
  FROM shop_orders WHERE synced_at < TIMESTAMP '2025-07-01'
)
SELECT p.id, p.shop_order_id, k.shop_order_key
FROM paid p JOIN keyed k ON k.id = p.shop_order_id
