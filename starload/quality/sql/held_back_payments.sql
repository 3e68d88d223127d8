-- The paid payments that lack an order or an agent.
WITH agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
)
SELECT id AS shop_transaction_id, shop_order_id, delivery_qr_code, amount, created_date,
       CASE WHEN shop_order_id IS NULL THEN 'missing'
            WHEN shop_order_id NOT IN (SELECT id FROM shop_orders) THEN 'unknown'
       END AS order_problem,
       CASE WHEN badge IN (SELECT badge FROM agents) THEN NULL
            WHEN badge IS NULL THEN 'missing'
            WHEN badge IN (SELECT lower(rtrim(qr_code, ' ')) FROM app_users)
              THEN 'holder_without_center'
            ELSE 'unknown' END AS agent_problem
FROM paid
WHERE order_problem IS NOT NULL OR agent_problem IS NOT NULL
