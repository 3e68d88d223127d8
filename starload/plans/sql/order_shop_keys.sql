-- The key that each order finds in the shop dimension of the first run.
WITH keyed AS (
  SELECT id, row_number() OVER (ORDER BY id) AS shop_key
  FROM shops WHERE synced_at < TIMESTAMP '2025-07-01'
)
SELECT o.id, o.shop_id, k.shop_key
FROM shop_orders o LEFT JOIN keyed k ON k.id = o.shop_id
