-- What the loads keep under exact and under relaxed text comparison.
WITH named_centers AS (
  SELECT d.distributor_name AS name
  FROM dist_centers c
  JOIN distributors d ON d.id = c.distributor_id
  JOIN brand_principals p ON p.id = c.principal_id
), exact_fact AS (
  SELECT DISTINCT t.id, u.first_name || ' ' || u.last_name
  FROM shop_order_transactions t
  JOIN shop_orders o ON o.id = t.shop_order_id
  JOIN app_users u ON u.qr_code = t.delivery_qr_code
  JOIN dist_centers c ON c.id = u.dist_center_id
  WHERE t.order_status = 'Paid'
), relaxed_fact AS (
  SELECT DISTINCT t.id, lower(rtrim(u.first_name || ' ' || u.last_name, ' '))
  FROM shop_order_transactions t
  JOIN shop_orders o ON o.id = t.shop_order_id
  JOIN app_users u ON lower(rtrim(u.qr_code, ' ')) = lower(rtrim(t.delivery_qr_code, ' '))
  JOIN dist_centers c ON c.id = u.dist_center_id
  WHERE lower(rtrim(t.order_status, ' ')) = 'paid'
)
SELECT 'exact' AS text_mode,
  (SELECT count(*) FROM named_centers
   WHERE NOT regexp_matches(name, 'Tech|zzjunk|Test Distributor')) AS centers,
  (SELECT count(*) FROM shops WHERE shop_code IN (
     SELECT shop_code FROM shops WHERE national_id IN (
       SELECT national_id FROM app_users))) AS signed_up_shops,
  (SELECT count(DISTINCT id) FROM shop_order_transactions
   WHERE order_status = 'Paid') AS paid_payments,
  count(DISTINCT id) AS loaded_payments, count(*) AS fact_rows
FROM exact_fact
UNION ALL
SELECT 'relaxed' AS text_mode,
  (SELECT count(*) FROM named_centers
   WHERE NOT regexp_matches(lower(rtrim(name, ' ')), 'tech|zzjunk|test distributor')) AS centers,
  (SELECT count(*) FROM shops WHERE lower(rtrim(shop_code, ' ')) IN (
     SELECT lower(rtrim(shop_code, ' ')) FROM shops WHERE lower(rtrim(national_id, ' ')) IN (
       SELECT lower(rtrim(national_id, ' ')) FROM app_users))) AS signed_up_shops,
  (SELECT count(DISTINCT id) FROM shop_order_transactions
   WHERE lower(rtrim(order_status, ' ')) = 'paid') AS paid_payments,
  count(DISTINCT id) AS loaded_payments, count(*) AS fact_rows
FROM relaxed_fact
