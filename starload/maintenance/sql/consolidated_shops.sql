-- The shops that are left after two refreshes, each followed by merging those that share a code.
WITH registrations AS (
  SELECT *, synced_at >= TIMESTAMP '2025-07-01' AS is_late,
         if(rtrim(shop_code, ' ') != '', 'code ' || lower(rtrim(shop_code, ' ')), 'id ' || id) AS tie
  FROM shops
), survivors AS (
  SELECT tie, first(id ORDER BY is_late, id) AS shop_id,
         any_value(shop_name ORDER BY is_late, id) AS shop_name,
         any_value(national_id ORDER BY is_late, id) AS national_id,
         any_value(shop_category ORDER BY is_late, id) AS shop_category,
         count(*) AS registrations
  FROM registrations GROUP BY tie
), records AS (
  SELECT tie, count(*) AS n
  FROM distributor_shops d JOIN registrations s ON s.id = d.shop_id GROUP BY tie
), sales AS (
  SELECT tie, count(*) AS n, sum(o.net_sales) AS total
  FROM shop_orders o JOIN registrations s ON s.id = o.shop_id
  WHERE o.synced_at >= TIMESTAMP '2025-07-01' OR NOT s.is_late
  GROUP BY tie
)
SELECT survivors.* EXCLUDE (tie), coalesce(records.n, 0) AS distributor_shop_count,
       coalesce(sales.n, 0) AS order_count, coalesce(sales.total, 0)::DECIMAL(29, 4) AS net_sales
FROM survivors LEFT JOIN records USING (tie) LEFT JOIN sales USING (tie)
