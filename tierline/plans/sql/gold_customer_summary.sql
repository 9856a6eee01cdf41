WITH sc AS {{silver_customers_clean}},
so AS {{silver_orders_clean}},
m AS (
  SELECT customer_id, count(*) AS total_orders,
         CAST(sum(order_amount) * 100 AS HUGEINT) AS cents,
         count(DISTINCT product_id) AS unique_products_purchased,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM so
  WHERE is_completed = 1 AND customer_id IS NOT NULL
  GROUP BY customer_id
),
j AS (
  SELECT sc.*, m.total_orders AS n, m.cents, m.unique_products_purchased, m.first_order_date, m.last_order_date,
         CAST(date_diff('day', m.last_order_date, DATE '2026-01-01') AS INTEGER) AS days
  FROM sc LEFT JOIN m ON sc.customer_id = m.customer_id
)
SELECT customer_id, email_normalized, first_name, last_name, country, customer_segment,
       CASE WHEN coalesce(n, 0) = 0 THEN 'inactive'
            WHEN days <= 30 THEN 'active'
            WHEN days <= 90 THEN 'at_risk'
            ELSE 'churned' END AS customer_status,
       signup_date, customer_tenure_days,
       CAST(coalesce(n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(cents, 0) / 100 AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce((2 * cents + n) // (2 * n), 0) / 100 AS DECIMAL(10,2)) AS avg_order_value,
       CAST(coalesce(cents, 0) / 100 AS DECIMAL(20,2)) AS customer_lifetime_value,
       unique_products_purchased, first_order_date, last_order_date,
       days AS days_since_last_order
FROM j
