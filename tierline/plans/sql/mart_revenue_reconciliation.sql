WITH orders_clean AS (
    WITH p AS (
      SELECT product_id, trim(product_name, ' ') AS product_name, category, price AS unit_price
      FROM bronze_products
      WHERE coalesce(price > 0, false)
    )
    SELECT o.order_id, o.customer_id, o.product_id, p.product_name, p.category, o.quantity, p.unit_price,
           CAST(o.quantity * p.unit_price AS DECIMAL(10,2)) AS order_amount,
           o.order_date,
           CAST(year(o.order_date) AS INTEGER) AS order_year,
           CAST(month(o.order_date) AS INTEGER) AS order_month,
           CAST(quarter(o.order_date) AS INTEGER) AS order_quarter,
           o.status,
           CASE WHEN o.status = 'completed' THEN 1 ELSE 0 END AS is_completed,
           o.created_at
    FROM bronze_orders o
    JOIN p ON o.product_id = p.product_id
    WHERE coalesce(o.quantity > 0, false)
      AND coalesce(o.status IN ('completed', 'pending', 'cancelled'), false)
), customers_clean AS (
    WITH c AS (
      SELECT customer_id,
             lower(trim(email, ' ')) AS email_normalized,
             string_split(full_name, ' ')[1] AS first_name,
             string_split(full_name, ' ')[2] AS last_name,
             country,
             signup_date,
             CAST(date_diff('day', signup_date, DATE '2026-01-01') AS INTEGER) AS customer_tenure_days,
             created_at
      FROM bronze_customers
    )
    SELECT customer_id, email_normalized, first_name, last_name, country, signup_date, customer_tenure_days,
           CASE WHEN customer_tenure_days > 365 THEN 'loyal'
                WHEN customer_tenure_days > 90 THEN 'active'
                ELSE 'new' END AS customer_segment,
           created_at
    FROM c
    WHERE coalesce(email_normalized IS NOT NULL AND (email_normalized LIKE '%@%' OR email_normalized LIKE 'customer_%'), false)
      AND coalesce(country IN ('US', 'CA', 'UK', 'AU'), false)
), copies AS (
    SELECT b.customer_id, (SELECT count(*) FROM customers_clean c WHERE c.customer_id = b.customer_id) AS copies
    FROM (SELECT DISTINCT customer_id FROM bronze_customers) b
), sorted AS (
    SELECT o.order_amount, coalesce(k.copies, 0) AS copies,
           CASE WHEN o.customer_id IS NULL THEN 'no_customer'
                WHEN k.customer_id IS NULL THEN 'unknown_customer'
                WHEN k.copies = 0 THEN 'dropped_customer'
                WHEN k.copies = 1 THEN 'counted_once'
                ELSE 'counted_repeatedly' END AS reason
    FROM orders_clean o LEFT JOIN copies k ON k.customer_id = o.customer_id
    WHERE o.is_completed = 1
)
SELECT reason, count(*) AS total_orders, sum(order_amount) AS daily_sales_revenue,
       sum(order_amount * copies) AS customer_summary_revenue
FROM sorted GROUP BY reason
