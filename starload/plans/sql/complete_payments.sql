-- The payment rows that are paid and name an order and a badge.
SELECT id, shop_order_id, delivery_qr_code
FROM shop_order_transactions
WHERE lower(rtrim(order_status, ' ')) = 'paid'
  AND shop_order_id IS NOT NULL AND delivery_qr_code IS NOT NULL
