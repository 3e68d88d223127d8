-- Every shop with the name of its officer.
SELECT s.id, s.rso_id, u.first_name || ' ' || u.last_name AS rso_name
FROM shops s LEFT JOIN app_users u ON u.id = s.rso_id
