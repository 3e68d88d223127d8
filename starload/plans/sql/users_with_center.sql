-- The accounts whose centre exists.
SELECT u.id AS agent_id, u.dist_center_id, c.dist_center_name
FROM app_users u
JOIN dist_centers c ON c.id = u.dist_center_id
