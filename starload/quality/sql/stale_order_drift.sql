-- How orders as loaded differ from their latest edits, per centre and month.
WITH order_edits AS (
  SELECT *
  FROM shop_order_changes
  QUALIFY row_number() OVER (PARTITION BY shop_order_id ORDER BY changed_at DESC, id DESC) = 1
)
SELECT o.dist_center_id, date_trunc('month', o.order_date)::DATE AS order_month,
       count(*) AS order_count,
       count(*) FILTER (e.is_deleted) AS deleted_orders,
       count(*) FILTER (NOT e.is_deleted AND lower(rtrim(e.order_status, ' '))
                        IS DISTINCT FROM lower(rtrim(o.order_status, ' '))) AS stale_status,
       count(*) FILTER (NOT e.is_deleted AND e.order_delivery_date
                        IS DISTINCT FROM o.order_delivery_date) AS stale_delivery,
       sum(coalesce(CASE WHEN e.id IS NULL THEN o.net_sales
                         WHEN NOT e.is_deleted THEN e.net_sales END, 0)
           - coalesce(o.net_sales, 0))::DECIMAL(29, 4) AS net_sales_drift,
       sum(coalesce(CASE WHEN e.id IS NULL THEN o.amount_paid
                         WHEN NOT e.is_deleted THEN e.amount_paid END, 0)
           - coalesce(o.amount_paid, 0))::DECIMAL(29, 4) AS amount_paid_drift
FROM shop_orders o
LEFT JOIN order_edits e ON e.shop_order_id = o.id
GROUP BY 1, 2
