-- The held-back payments at the end of each day.
WITH agents AS (
  SELECT u.id, lower(rtrim(u.qr_code, ' ')) AS badge, u.first_name || ' ' || u.last_name AS name,
         greatest(u.synced_at, c.synced_at) AS loadable_at
  FROM app_users u
  JOIN dist_centers c ON c.id = u.dist_center_id
), paid AS (
  SELECT DISTINCT *, lower(rtrim(delivery_qr_code, ' ')) AS badge
  FROM shop_order_transactions
  WHERE lower(rtrim(order_status, ' ')) = 'paid'
), waits AS (
  SELECT coalesce(p.amount, 0) AS amount, p.synced_at::DATE AS arrived_on,
         CASE WHEN o.id IS NOT NULL AND b.badge IS NOT NULL
              THEN greatest(p.synced_at, o.synced_at, b.known_at)::DATE END AS released_on
  FROM paid p
  LEFT JOIN shop_orders o ON o.id = p.shop_order_id
  LEFT JOIN (SELECT badge, min(loadable_at) AS known_at FROM agents GROUP BY 1) b
    ON b.badge = p.badge
), moves AS (
  SELECT arrived_on AS report_date, 1 AS step, amount FROM waits
  UNION ALL
  SELECT released_on, -1, -amount FROM waits WHERE released_on IS NOT NULL
)
SELECT report_date, count(*) FILTER (step = 1) AS arrived, count(*) FILTER (step = -1) AS released,
       (sum(sum(step)) OVER (ORDER BY report_date))::BIGINT AS backlog,
       (sum(sum(amount)) OVER (ORDER BY report_date))::DECIMAL(29, 4) AS backlog_amount
FROM moves
GROUP BY 1
