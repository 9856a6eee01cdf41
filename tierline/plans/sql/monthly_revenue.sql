WITH so AS {{silver_orders_clean}},
m AS (
  SELECT order_year, order_month, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
  FROM so WHERE is_completed = 1 GROUP BY order_year, order_month
)
SELECT m.*, CAST(m.total_revenue - p.total_revenue AS DECIMAL(21,2)) AS revenue_change
FROM m LEFT JOIN m p ON p.order_year * 12 + p.order_month = m.order_year * 12 + m.order_month - 1
