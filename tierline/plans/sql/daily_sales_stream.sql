-- Streamed daily totals equal the same columns of the daily sales mart.
SELECT order_date, total_orders, total_revenue, total_units_sold, unique_customers, unique_products
FROM {{gold_daily_sales}}
