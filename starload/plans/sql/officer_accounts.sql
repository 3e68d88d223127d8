-- The accounts that hold the sales officer role.
SELECT id, user_name FROM app_users WHERE id IN (SELECT user_id FROM user_roles WHERE role_id = 4)
