-- What was collected for each order and what is left.
WITH paid AS (
  SELECT DISTINCT *
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), matched AS (
  SELECT o.id AS shop_order_id, count(p.id) AS payment_count,
         coalesce(sum(p.amount), 0)::DECIMAL(29, 4) AS collected,
         max(p.created_date) AS last_payment_date,
         (o.order_amount_to_pay - collected)::DECIMAL(29, 4) AS balance, o.amount_paid
  FROM shop_orders o LEFT JOIN paid p ON p.shop_order_id = o.id
  GROUP BY o.id, o.order_amount_to_pay, o.amount_paid
)
SELECT * EXCLUDE (amount_paid),
       CASE WHEN balance IS NULL THEN 'unknown' WHEN balance = 0 THEN 'settled'
            WHEN balance < 0 THEN 'overpaid' WHEN collected > 0 THEN 'partial'
            ELSE 'unpaid' END AS settlement,
       (collected - coalesce(amount_paid, 0))::DECIMAL(29, 4) AS booking_gap
FROM matched
