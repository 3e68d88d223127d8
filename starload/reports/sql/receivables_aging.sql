-- The open orders at each month end, by centre and age.
WITH paid AS (
  SELECT DISTINCT *
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), month_ends AS (
  SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS as_of_date FROM range(24) r(n)
), balances AS (
  SELECT as_of_date, o.dist_center_id, as_of_date - o.order_date::DATE AS age,
         o.order_amount_to_pay - coalesce(sum(p.amount), 0) AS balance
  FROM shop_orders o
  JOIN month_ends ON o.order_date::DATE <= as_of_date
  LEFT JOIN paid p ON p.shop_order_id = o.id AND p.created_date::DATE <= as_of_date
  GROUP BY as_of_date, o.id, o.dist_center_id, o.order_date, o.order_amount_to_pay
)
SELECT as_of_date, dist_center_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            ELSE '91+' END AS age_band,
       count(*) AS open_orders, sum(balance)::DECIMAL(29, 4) AS open_amount
FROM balances WHERE balance > 0
GROUP BY 1, 2, 3
