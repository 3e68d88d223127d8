-- The distributor shops whose distributor passes every exclusion pattern.
SELECT s.id, s.shop_name, d.distributor_name
FROM distributor_shops s
JOIN dist_centers c ON c.id = s.dist_center_id
JOIN distributors d ON d.id = c.distributor_id
WHERE NOT regexp_matches(lower(d.distributor_name), 'tech|zzjunk|test distributor')
