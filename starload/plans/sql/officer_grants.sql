-- Every grant of the sales officer role.
SELECT user_id, role_id, synced_at FROM user_roles WHERE role_id = 4
