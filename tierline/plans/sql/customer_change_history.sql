WITH v AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, created_at) = 1
)
SELECT customer_id, email, full_name, country, signup_date, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS valid_to,
       lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) IS NULL AS is_current
FROM v
