-- Orders and distinct buyers of completed sales per day, month and year.
WITH s AS (SELECT order_date, customer_id FROM {{silver_orders_clean}} WHERE is_completed = 1),
p AS (
  SELECT 'day' AS period, order_date AS period_start, customer_id FROM s
  UNION ALL SELECT 'month', CAST(date_trunc('month', order_date) AS DATE), customer_id FROM s
  UNION ALL SELECT 'year', CAST(date_trunc('year', order_date) AS DATE), customer_id FROM s
)
SELECT period, period_start, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM p GROUP BY period, period_start
