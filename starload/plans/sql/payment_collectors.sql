-- Each paid payment with every different name among the holders of its badge.
WITH agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
)
SELECT p.id, p.delivery_qr_code, min(a.name) AS delivery_agent_name
FROM paid p JOIN agents a USING (badge)
GROUP BY p.id, p.delivery_qr_code, lower(rtrim(a.name, ' '))
