-- The payments that four runs load while statuses change, and whether each is still paid.
WITH runs AS (
  SELECT * FROM (VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2025-01-01'),
                        (3, TIMESTAMP '2025-07-01'), (4, TIMESTAMP 'infinity')) r(load_run, cutoff)
), badges AS (
  SELECT lower(rtrim(u.qr_code, ' ')) AS code, min(greatest(u.synced_at, c.synced_at)) AS known_at
  FROM app_users u JOIN dist_centers c ON c.id = u.dist_center_id
  GROUP BY 1
), seen AS (
  SELECT t.id, t.shop_order_id, t.amount, t.delivery_qr_code, r.load_run, r.cutoff,
         if(e.id IS NULL, t.order_status, e.order_status) AS status
  FROM shop_order_transactions t
  JOIN runs r ON t.synced_at < r.cutoff
  LEFT JOIN payment_status_changes e ON e.shop_transaction_id = t.id AND e.synced_at < r.cutoff
  QUALIFY row_number() OVER (PARTITION BY t.id, load_run ORDER BY e.changed_at DESC, e.id DESC) = 1
)
SELECT s.id AS shop_transaction_id, s.shop_order_id, s.amount AS amount_paid, s.load_run,
       s.status AS transaction_status,
       coalesce(lower(rtrim(z.status, ' ')) = 'paid', false) AS still_paid
FROM seen s
JOIN shop_orders o ON o.id = s.shop_order_id AND o.synced_at < s.cutoff
JOIN badges b ON b.code = lower(rtrim(s.delivery_qr_code, ' ')) AND b.known_at < s.cutoff
JOIN seen z ON z.id = s.id AND z.load_run = 4
WHERE lower(rtrim(s.status, ' ')) = 'paid'
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.load_run) = 1
