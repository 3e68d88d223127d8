-- The shops and sales of each sales officer.
SELECT u.id AS user_id, u.first_name || ' ' || u.last_name AS rso_name,
       (SELECT count(*) FROM shops WHERE rso_id = u.id) AS assigned_shops,
       count(DISTINCT d.id) AS inducted_shops,
       count(DISTINCT o.distributor_shop_id) AS ordering_shops, count(o.id) AS order_count,
       coalesce(sum(o.net_sales), 0)::DECIMAL(29, 4) AS net_sales,
       max(o.order_date) AS last_order_date
FROM app_users u
LEFT JOIN distributor_shops d ON d.induction_rso_id = u.id
LEFT JOIN shop_orders o ON o.distributor_shop_id = d.id
WHERE u.id IN (SELECT user_id FROM user_roles WHERE role_id = 4)
GROUP BY u.id, u.first_name, u.last_name
