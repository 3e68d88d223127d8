-- The group of each shop, by following every chain of ties.
WITH RECURSIVE usable AS (
  SELECT id, nullif(lower(rtrim(shop_code, ' ')), '') AS code,
         nullif(nullif(lower(rtrim(national_id, ' ')), ''), 'n000-000000-0') AS owner
  FROM shops
), ties AS (
  SELECT a.id AS a, b.id AS b FROM usable a JOIN usable b USING (code)
  UNION
  SELECT a.id, b.id FROM usable a JOIN usable b USING (owner)
), reach(shop_id, other) AS (
  SELECT id, id FROM shops
  UNION
  SELECT r.shop_id, t.b FROM reach r JOIN ties t ON t.a = r.other
)
SELECT shop_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY 1
