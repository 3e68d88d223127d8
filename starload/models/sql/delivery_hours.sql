-- The orders that get an expected delivery time, and how long each in fact took.
SELECT id AS shop_order_id,
       if(order_delivery_date >= order_date, epoch(order_delivery_date - order_date) / 3600, NULL)
         AS actual_hours
FROM shop_orders WHERE order_date >= TIMESTAMP '2025-07-01'
