-- The shops that still order in each month after their first.
WITH dated AS (
  SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY distributor_shop_id))::DATE
            AS cohort_month
  FROM shop_orders WHERE distributor_shop_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
  SELECT cohort_month, count(DISTINCT distributor_shop_id) AS cohort_shops FROM dated GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       cohort_shops, count(DISTINCT distributor_shop_id) AS active_shops,
       coalesce(sum(net_sales), 0)::DECIMAL(29, 4) AS net_sales,
       count(DISTINCT distributor_shop_id) / cohort_shops AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
