-- Each order with the master shop that was linked at order time.
WITH edits AS (
  SELECT * FROM shop_link_changes
  QUALIFY row_number() OVER (PARTITION BY distributor_shop_id, changed_at ORDER BY id DESC) = 1
), linked AS (
  SELECT o.id AS shop_order_id, o.distributor_shop_id, o.shop_id AS order_shop_id,
         if(e.id IS NULL, d.shop_id, e.shop_id) AS linked_shop_id, e.changed_at AS link_changed_at
  FROM shop_orders o
  LEFT JOIN distributor_shops d ON d.id = o.distributor_shop_id
  ASOF LEFT JOIN edits e ON e.distributor_shop_id = d.id AND o.order_date >= e.changed_at
)
SELECT *, CASE WHEN order_shop_id = linked_shop_id THEN 'same'
               WHEN order_shop_id <> linked_shop_id THEN 'different' ELSE 'unknown' END AS agreement
FROM linked
