-- All payment attempts without copies.
SELECT DISTINCT * FROM shop_order_transactions
