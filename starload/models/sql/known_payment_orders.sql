-- The paid payments that get a suggestion, with the order that each is linked to now.
SELECT DISTINCT p.id AS shop_transaction_id, o.id AS known_order_id
FROM shop_order_transactions p LEFT JOIN shop_orders o ON o.id = p.shop_order_id
WHERE lower(rtrim(p.order_status, ' ')) = 'paid'
  AND (o.id IS NULL OR p.synced_at >= TIMESTAMP '2025-07-01')
