-- Completed sales by country, category and month, with every subtotal; ``level`` names the grouping.
WITH s AS (
  SELECT c.country, o.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.quantity, o.order_amount, o.customer_id
  FROM {{silver_orders_clean}} o LEFT JOIN {{silver_customers_latest}} c ON o.customer_id = c.customer_id
  WHERE o.is_completed = 1
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN GROUPING(country) = 0 THEN 'country' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END,
                                 CASE WHEN GROUPING(month) = 0 THEN 'month' END), ''), 'total') AS level,
       country, category, month, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM s GROUP BY CUBE (country, category, month)
HAVING count(*) > 0
