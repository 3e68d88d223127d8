-- The payments that were booked again under a new id.
WITH paid AS (
  SELECT DISTINCT *
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
)
SELECT id AS shop_transaction_id, first_value(id) OVER w AS original_id, shop_order_id, amount,
       (epoch_us(created_date) - epoch_us(first_value(created_date) OVER w)) // 1000000
         AS gap_seconds
FROM paid
WHERE shop_order_id IS NOT NULL AND amount IS NOT NULL AND rtrim(transaction_id, ' ') <> ''
WINDOW w AS (PARTITION BY shop_order_id, amount, lower(rtrim(transaction_id, ' '))
             ORDER BY created_date NULLS LAST, id)
QUALIFY row_number() OVER w > 1
