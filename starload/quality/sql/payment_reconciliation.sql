-- Paid money in the source against a freshly loaded payment fact, per month.
WITH agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), names AS (
  SELECT badge, count(*) AS n FROM (SELECT DISTINCT badge, lower(rtrim(name, ' ')) FROM agents)
  GROUP BY 1
), loaded AS (
  SELECT p.created_date, coalesce(p.amount, 0) AS amount, if(o.id IS NULL, 0, coalesce(n, 0)) AS n
  FROM paid p
  LEFT JOIN shop_orders o ON o.id = p.shop_order_id
  LEFT JOIN names USING (badge)
)
SELECT date_trunc('month', created_date)::DATE AS payment_month,
       count(*) AS source_rows, sum(amount)::DECIMAL(29, 4) AS source_amount,
       count(*) FILTER (n = 0) AS held_rows,
       sum(if(n = 0, amount, 0))::DECIMAL(29, 4) AS held_amount,
       sum(greatest(n - 1, 0))::BIGINT AS extra_rows,
       sum(amount * greatest(n - 1, 0))::DECIMAL(29, 4) AS extra_amount,
       sum(n)::BIGINT AS fact_rows, sum(amount * n)::DECIMAL(29, 4) AS fact_amount
FROM loaded
GROUP BY 1
