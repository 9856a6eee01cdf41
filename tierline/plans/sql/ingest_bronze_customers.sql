-- Every delivered customer row, unchanged.
SELECT customer_id, email, full_name, country, signup_date, created_at FROM bronze_customers
