-- The orders that the first run did not load.
SELECT id, order_date, synced_at FROM shop_orders WHERE synced_at >= TIMESTAMP '2025-07-01'
