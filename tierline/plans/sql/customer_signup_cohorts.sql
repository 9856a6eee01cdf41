-- Signup-month cohorts of the latest customer records, and per later month the
-- number of cohort members with a completed order in it, out of the cohort.
WITH sc AS {{silver_customers_latest}},
so AS {{silver_orders_clean}},
c AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month FROM sc WHERE signup_date IS NOT NULL),
sizes AS (SELECT signup_month, count(*) AS cohort_customers FROM c GROUP BY signup_month),
act AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM so WHERE status = 'completed' AND customer_id IS NOT NULL
),
j AS (
  SELECT c.signup_month, act.order_month, count(*) AS active_customers
  FROM c JOIN act ON c.customer_id = act.customer_id
  WHERE act.order_month >= c.signup_month
  GROUP BY c.signup_month, act.order_month
)
SELECT j.signup_month, j.order_month,
       CAST((year(j.order_month) * 12 + month(j.order_month)) - (year(j.signup_month) * 12 + month(j.signup_month)) AS INTEGER)
         AS months_since_signup,
       s.cohort_customers, j.active_customers,
       round(j.active_customers / s.cohort_customers, 4) AS retention_rate
FROM j JOIN sizes s ON j.signup_month = s.signup_month
