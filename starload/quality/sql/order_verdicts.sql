-- The problems of each order.
WITH checked AS (
  SELECT o.id AS shop_order_id, concat_ws(',',
    if(o.order_date IS NULL, 'missing_date', NULL),
    if(o.net_sales IS NULL OR o.order_amount_to_pay IS NULL, 'missing_amount', NULL),
    if(o.order_delivery_date < o.order_date, 'delivered_before_ordered', NULL),
    if(c.id IS NULL, 'unknown_center', NULL),
    if(d.id IS NULL, 'unknown_distributor_shop', NULL),
    if(o.dist_center_id IS NOT NULL AND rtrim(o.invoice_number, ' ') <> ''
       AND o.id > min(o.id)
                    OVER (PARTITION BY o.dist_center_id, lower(rtrim(o.invoice_number, ' '))),
       'repeated_invoice', NULL)) AS problems
  FROM shop_orders o
  LEFT JOIN dist_centers c ON c.id = o.dist_center_id
  LEFT JOIN distributor_shops d ON d.id = o.distributor_shop_id
)
SELECT *, problems = '' AS accepted
FROM checked
