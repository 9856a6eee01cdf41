-- Completed-order totals per buying customer, known to the customer table or not.
WITH so AS {{silver_orders_clean}}
SELECT customer_id, count(*) AS total_orders, CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT product_id) AS unique_products
FROM so WHERE is_completed = 1 AND customer_id IS NOT NULL
GROUP BY customer_id
