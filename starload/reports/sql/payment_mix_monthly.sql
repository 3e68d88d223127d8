-- Attempts and paid money per month, payment type and provider.
WITH mix AS (
  SELECT date_trunc('month', created_date)::DATE AS payment_month,
         lower(rtrim(payment_type, ' ')) AS payment_type, lower(rtrim(mfi_type, ' ')) AS mfi_type,
         count(*) AS attempts,
         count(*) FILTER (lower(rtrim(order_status, ' ')) = 'paid') AS paid_count,
         coalesce(sum(amount) FILTER (lower(rtrim(order_status, ' ')) = 'paid'), 0)::DECIMAL(29, 4)
           AS paid_amount
  FROM (SELECT DISTINCT * FROM shop_order_transactions)
  GROUP BY 1, 2, 3
)
SELECT m.*, m.paid_count / m.attempts AS success_rate,
       if(sum(m.paid_amount) OVER w > 0, m.paid_amount::DOUBLE / sum(m.paid_amount) OVER w, NULL)
         AS amount_share,
       b.paid_amount AS previous_paid_amount
FROM mix m
LEFT JOIN mix b ON b.payment_month + INTERVAL 1 MONTH = m.payment_month
 AND b.payment_type IS NOT DISTINCT FROM m.payment_type
 AND b.mfi_type IS NOT DISTINCT FROM m.mfi_type
WINDOW w AS (PARTITION BY m.payment_month)
