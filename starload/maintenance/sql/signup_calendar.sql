-- Every day between the first and last signup, with its signups.
WITH days AS (
  SELECT unnest(generate_series(min(created_date)::DATE, max(created_date)::DATE, INTERVAL 1 DAY))
         ::DATE AS calendar_date
  FROM app_users
), counted AS (
  SELECT calendar_date, count(u.id) AS signups,
         count(*) FILTER (u.id IN (SELECT user_id FROM user_roles WHERE role_id = 4)) AS officers
  FROM days LEFT JOIN app_users u ON u.created_date::DATE = calendar_date
  GROUP BY 1
)
SELECT strftime(calendar_date, '%Y%m%d') AS date_key, calendar_date,
       isodow(calendar_date)::INT AS weekday_number, signups, officers AS officer_signups,
       (sum(officers) OVER (ORDER BY calendar_date))::BIGINT AS officers_to_date
FROM counted
