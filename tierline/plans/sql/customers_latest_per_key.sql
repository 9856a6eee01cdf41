SELECT customer_id, email, full_name, country, signup_date, created_at
FROM bronze_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) = 1
