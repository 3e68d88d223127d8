-- The fixed values that the fact adds to each paid payment.
WITH paid AS (
  SELECT DISTINCT *
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
)
SELECT id AS shop_transaction_id, order_status AS transaction_status,
       'Paid' AS modified_or_actual_status, 0 AS wallet_transaction_id
FROM paid
