-- The values that make up at least 1% of a text join column.
WITH cells(source_column, v) AS (
  SELECT 'shop_order_transactions.delivery_qr_code', delivery_qr_code FROM shop_order_transactions
  UNION ALL SELECT 'app_users.qr_code', qr_code FROM app_users
  UNION ALL SELECT 'app_users.national_id', national_id FROM app_users
  UNION ALL SELECT 'shops.national_id', national_id FROM shops
  UNION ALL SELECT 'shops.shop_code', shop_code FROM shops
)
SELECT source_column, lower(rtrim(v, ' ')) AS key_value,
       (sum(count(*)) OVER (PARTITION BY source_column))::BIGINT AS total_rows,
       count(*) AS estimated_rows
FROM cells WHERE v IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_rows * 100 >= total_rows
