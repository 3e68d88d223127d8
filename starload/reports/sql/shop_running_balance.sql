-- The statement of account of each distributor shop.
WITH paid AS (
  SELECT DISTINCT *
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), entries AS (
  SELECT 'order' AS entry_type, id AS entry_id, distributor_shop_id, order_date AS entry_time,
         coalesce(order_amount_to_pay, 0) AS amount
  FROM shop_orders
  UNION ALL
  SELECT 'payment', p.id, o.distributor_shop_id, p.created_date, -coalesce(p.amount, 0)
  FROM paid p JOIN shop_orders o ON o.id = p.shop_order_id
)
SELECT entry_type, entry_id, distributor_shop_id, entry_time, row_number() OVER w AS entry_number,
       amount, (sum(amount) OVER w)::DECIMAL(29, 4) AS balance
FROM entries
WHERE distributor_shop_id IS NOT NULL AND entry_time IS NOT NULL
WINDOW w AS (PARTITION BY distributor_shop_id ORDER BY entry_time, entry_type, entry_id)
