-- The delivery agent dimension after two runs.
SELECT u.id AS agent_id, u.first_name, u.last_name, u.qr_code, c.dist_center_name,
       if(greatest(u.synced_at, c.synced_at) < TIMESTAMP '2025-07-01', 1, 2) AS load_run
FROM app_users u
JOIN dist_centers c ON c.id = u.dist_center_id
