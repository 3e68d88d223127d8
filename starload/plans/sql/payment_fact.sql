-- The payment fact after two runs.
WITH runs AS (
  SELECT * FROM (VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-07-01'),
                        (2, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')
  ) r(load_run, opens, cutoff)
), agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name,
         greatest(u.synced_at, c.synced_at) AS loadable_at
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), order_keys AS (
  SELECT id, load_run, row_number() OVER (ORDER BY load_run, id) AS key
  FROM shop_orders JOIN runs ON synced_at >= opens AND synced_at < cutoff
), matches AS (
  SELECT p.*, a.name, r.load_run
  FROM paid p
  JOIN shop_orders o ON o.id = p.shop_order_id
  JOIN agents a USING (badge)
  JOIN runs r ON greatest(p.synced_at, o.synced_at, a.loadable_at) < r.cutoff
  QUALIFY r.load_run = min(r.load_run) OVER (PARTITION BY p.id)
)
SELECT m.id AS shop_transaction_id, m.transaction_id, m.payment_type, m.amount AS amount_paid,
       m.order_status AS transaction_status, m.created_date AS payment_date, m.mfi_type, m.till_id,
       m.sender_contact_no, m.delivery_qr_code, m.name AS delivery_agent_name,
       'Paid' AS modified_or_actual_status, 0 AS wallet_transaction_id, k.key AS shop_order_key,
       m.shop_order_id, m.load_run
FROM matches m
JOIN order_keys k ON k.id = m.shop_order_id
QUALIFY row_number() OVER (PARTITION BY m.id, lower(rtrim(m.name, ' ')) ORDER BY m.name) = 1
