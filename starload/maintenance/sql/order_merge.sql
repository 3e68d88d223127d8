-- The orders after later arrivals, edits and deletions are merged in.
WITH order_edits AS (
  SELECT *
  FROM shop_order_changes
  QUALIFY row_number() OVER (PARTITION BY shop_order_id ORDER BY changed_at DESC, id DESC) = 1
)
SELECT o.id AS shop_order_id, o.order_date,
       if(e.id IS NULL, o.order_status, e.order_status) AS order_status,
       if(e.id IS NULL, o.net_sales, e.net_sales) AS net_sales,
       if(e.id IS NULL, o.amount_paid, e.amount_paid) AS amount_paid,
       if(e.id IS NULL, o.order_delivery_date, e.order_delivery_date) AS order_delivery_date,
       CASE WHEN o.synced_at >= TIMESTAMP '2025-07-01' THEN 'inserted'
            WHEN e.id IS NOT NULL
             AND (e.order_status IS DISTINCT FROM o.order_status
               OR e.net_sales IS DISTINCT FROM o.net_sales
               OR e.amount_paid IS DISTINCT FROM o.amount_paid
               OR e.order_delivery_date IS DISTINCT FROM o.order_delivery_date) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM shop_orders o
LEFT JOIN order_edits e ON e.shop_order_id = o.id
WHERE e.is_deleted IS NOT TRUE
