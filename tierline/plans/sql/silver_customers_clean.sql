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
