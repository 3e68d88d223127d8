-- Each loadable payment once, with its order, shop and centre.
WITH centers AS (
  SELECT c.id, c.dist_center_name, c.principal_id, d.distributor_name, d.city, p.principal_name
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
  WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
), badges AS (
  SELECT lower(rtrim(qr_code, ' ')) AS badge, min(id) AS agent_id, count(*) AS holders
  FROM app_users
  WHERE dist_center_id IN (SELECT id FROM dist_centers)
  GROUP BY 1
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
)
SELECT p.id AS shop_transaction_id, date_trunc('month', p.created_date)::DATE AS payment_month,
       p.amount AS amount_paid, b.agent_id, b.holders AS matching_agents, p.shop_order_id,
       o.order_date, s.shop_name, s.area, c.dist_center_name, c.distributor_name, c.principal_name
FROM paid p
JOIN badges b USING (badge)
JOIN shop_orders o ON o.id = p.shop_order_id
LEFT JOIN shops s ON s.id = o.shop_id
LEFT JOIN centers c ON c.id = o.dist_center_id
