-- The distributor shops whose latest edit gives them a first link or another one.
WITH current_links AS (
  SELECT d.id, CASE WHEN e.id IS NULL THEN d.shop_id ELSE e.shop_id END AS shop_id
  FROM distributor_shops d
  LEFT JOIN shop_link_changes e ON e.distributor_shop_id = d.id
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY e.changed_at DESC, e.id DESC) = 1
)
SELECT id, d.shop_id AS old_shop_id, l.shop_id
FROM distributor_shops d JOIN current_links l USING (id)
WHERE l.shop_id IS NOT NULL AND l.shop_id IS DISTINCT FROM d.shop_id
