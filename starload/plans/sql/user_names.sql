-- The full name of each account.
SELECT id, first_name || ' ' || last_name AS full_name FROM app_users
