-- The orders that get a risk, and whether each was in fact paid late.
WITH paid AS (
  SELECT DISTINCT id, shop_order_id, amount, created_date FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
)
SELECT o.id AS shop_order_id, coalesce(sum(p.amount), 0) < o.order_amount_to_pay AS was_late
FROM shop_orders o
LEFT JOIN paid p ON p.shop_order_id = o.id AND p.created_date <= o.order_date + INTERVAL 14 DAY
WHERE o.order_date >= TIMESTAMP '2025-07-01' AND o.order_amount_to_pay > 0
GROUP BY o.id, o.order_amount_to_pay
