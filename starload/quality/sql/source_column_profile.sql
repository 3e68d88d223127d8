-- Counts of rows, nulls and different values for every operational column.
WITH cells AS (
  SELECT 'brand_principals' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM brand_principals)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'distributors' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM distributors)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'dist_centers' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM dist_centers)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'app_users' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM app_users)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'user_roles' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM user_roles)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shops' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shops)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'distributor_shops' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM distributor_shops)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shop_orders' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shop_order_transactions' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_transactions)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), declared AS (
  SELECT table_name, column_name, data_type, data_type = 'VARCHAR' AS is_text
  FROM information_schema.columns
  WHERE table_name IN ('brand_principals', 'distributors', 'dist_centers', 'app_users',
                       'user_roles', 'shops', 'distributor_shops', 'shop_orders',
                       'shop_order_transactions')
)
SELECT d.table_name, d.column_name, count(c.table_name) AS row_count,
       count(c.table_name) - count(v) AS null_count,
       count(DISTINCT if(data_type = 'DOUBLE' AND v = '-0.0', '0.0', v)) AS distinct_count,
       if(is_text, count(*) FILTER (rtrim(v, ' ') = ''), NULL) AS blank_count,
       if(is_text, count(DISTINCT lower(rtrim(v, ' '))), NULL) AS normalised_distinct_count,
       if(is_text, coalesce(max(length(v)), 0), NULL)::INT AS max_length
FROM declared d
LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, is_text
