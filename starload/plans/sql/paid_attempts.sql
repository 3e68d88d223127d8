-- The payment rows whose status reads as paid.
SELECT id, order_status, amount
FROM shop_order_transactions
WHERE lower(rtrim(order_status, ' ')) = 'paid'
