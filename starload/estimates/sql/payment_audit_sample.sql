-- The payments on which a sampling point falls.
WITH paid AS (
  SELECT DISTINCT *
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), laid_out AS (
  SELECT id AS shop_transaction_id, date_trunc('month', created_date)::DATE AS payment_month,
         amount,
         (sum(amount) OVER (PARTITION BY payment_month ORDER BY created_date, id))::DECIMAL(29, 4)
           AS cumulative_amount
  FROM paid WHERE amount > 0 AND created_date IS NOT NULL
)
SELECT *, (floor(cumulative_amount)::BIGINT + 50000) // 100000
        - (floor(cumulative_amount - amount)::BIGINT + 50000) // 100000 AS hits
FROM laid_out
WHERE hits > 0
