-- The badges that several agents hold, and the money repeated because of them.
WITH agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), shared AS (
  SELECT badge, count(*) AS agent_count,
         count(DISTINCT lower(rtrim(name, ' '))) + max((name IS NULL)::INT) AS name_count
  FROM agents WHERE badge IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1
)
SELECT s.badge AS qr_code, agent_count, name_count, count(p.id) AS payment_count,
       coalesce(sum(p.amount), 0)::DECIMAL(29, 4) AS paid_amount,
       count(p.id) * name_count AS fact_rows,
       (coalesce(sum(p.amount), 0) * (name_count - 1))::DECIMAL(29, 4) AS overcounted_amount
FROM shared s
LEFT JOIN (SELECT * FROM paid WHERE shop_order_id IN (SELECT id FROM shop_orders)) p
  ON p.badge = s.badge
GROUP BY 1, 2, 3
