-- The centres that the dimension leaves out, and what hangs on them.
SELECT c.id AS dist_center_id, d.distributor_name,
       CASE WHEN d.id IS NULL THEN 'no_distributor'
            WHEN p.id IS NULL THEN 'no_principal'
            WHEN d.distributor_name IS NULL THEN 'no_name'
            WHEN d.distributor_name ILIKE '%tech%' THEN 'tech'
            WHEN d.distributor_name ILIKE '%zzjunk%' THEN 'zzjunk'
            WHEN d.distributor_name ILIKE '%test distributor%' THEN 'test distributor'
       END AS reason,
       (SELECT count(*) FROM app_users WHERE dist_center_id = c.id) AS agent_count,
       (SELECT count(*) FROM distributor_shops WHERE dist_center_id = c.id)
         AS distributor_shop_count,
       (SELECT count(*) FROM shop_orders WHERE dist_center_id = c.id) AS order_count,
       (SELECT coalesce(sum(net_sales), 0) FROM shop_orders WHERE dist_center_id = c.id)
         ::DECIMAL(29, 4) AS net_sales
FROM dist_centers c
LEFT JOIN distributors d ON d.id = c.distributor_id
LEFT JOIN brand_principals p ON p.id = c.principal_id
WHERE reason IS NOT NULL
