-- The nearest directly signed-up shop, by a search outwards from each of those.
WITH RECURSIVE usable AS (
  SELECT id, nullif(lower(rtrim(shop_code, ' ')), '') AS code,
         nullif(nullif(lower(rtrim(national_id, ' ')), ''), 'n000-000000-0') AS owner
  FROM shops
), ties AS (
  SELECT a.id AS a, b.id AS b FROM usable a JOIN usable b USING (code)
  UNION
  SELECT a.id, b.id FROM usable a JOIN usable b USING (owner)
), direct AS (
  SELECT s.id, min(u.id) AS user_id
  FROM usable s JOIN app_users u ON lower(rtrim(u.national_id, ' ')) = s.owner
  GROUP BY 1
), walks(shop_id, via, hops) USING KEY (shop_id, via) AS (
  SELECT id, id, 0 FROM direct
  UNION ALL
  SELECT DISTINCT t.b, w.via, w.hops + 1
  FROM walks w
  JOIN ties t ON t.a = w.shop_id
  ANTI JOIN recurring.walks seen ON seen.shop_id = t.b AND seen.via = w.via
)
SELECT s.id AS shop_id, w.hops, w.via AS via_shop_id, d.user_id
FROM shops s
LEFT JOIN walks w ON w.shop_id = s.id
LEFT JOIN direct d ON d.id = w.via
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY w.hops, w.via) = 1
