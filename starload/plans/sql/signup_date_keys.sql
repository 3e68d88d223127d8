-- The signup date key of each sales officer.
SELECT id AS user_id, created_date AS signup_date,
       strftime(created_date, '%Y%m%d') AS signup_date_key
FROM app_users WHERE id IN (SELECT user_id FROM user_roles WHERE role_id = 4)
