-- What each agent collected per day.
WITH badges AS (
  SELECT lower(rtrim(qr_code, ' ')) AS badge, min(id) AS agent_id
  FROM app_users
  WHERE dist_center_id IN (SELECT id FROM dist_centers)
  GROUP BY 1
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
)
SELECT b.agent_id, p.created_date::DATE AS collection_date, count(*) AS payment_count,
       count(DISTINCT o.id) AS order_count, coalesce(sum(p.amount), 0)::DECIMAL(29, 4) AS collected,
       coalesce(sum(p.amount) FILTER (lower(rtrim(p.payment_type, ' ')) = 'cash'), 0)
         ::DECIMAL(29, 4) AS cash_collected,
       count(*) FILTER (o.delivery_agent_id <> b.agent_id) AS stand_in_payments
FROM paid p
JOIN badges b USING (badge)
JOIN shop_orders o ON o.id = p.shop_order_id
GROUP BY 1, 2
