-- Every link that a distributor shop has had, and when.
WITH links AS (
  SELECT id AS distributor_shop_id, shop_id, NULL::TIMESTAMP AS valid_from FROM distributor_shops
  UNION ALL
  SELECT distributor_shop_id, shop_id, changed_at
  FROM shop_link_changes
  WHERE distributor_shop_id IN (SELECT id FROM distributor_shops)
  QUALIFY row_number() OVER (PARTITION BY distributor_shop_id, changed_at ORDER BY id DESC) = 1
), versions AS (
  SELECT * FROM links
  QUALIFY valid_from IS NULL OR shop_id IS DISTINCT FROM
          lag(shop_id) OVER (PARTITION BY distributor_shop_id ORDER BY valid_from NULLS FIRST)
)
SELECT distributor_shop_id, (row_number() OVER w)::INT AS version_number, shop_id, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY distributor_shop_id ORDER BY valid_from NULLS FIRST)
