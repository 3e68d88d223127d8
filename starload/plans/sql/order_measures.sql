-- What the order fact copies from each order.
SELECT id AS shop_order_id, delivery_agent_id, delivery_agent_name, order_date, order_delivery_date,
       net_sales, original_net_sales, invoice_number,
       platform_invoice_number AS distributor_invoice_number, order_amount_to_pay, amount_paid,
       order_status
FROM shop_orders
