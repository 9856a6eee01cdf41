WITH c AS (
  SELECT customer_id, created_at, lower(trim(email, ' ')) AS email_normalized, country, signup_date
  FROM bronze_customers
)
SELECT customer_id, created_at, email_normalized, country,
       list_filter([CASE WHEN NOT coalesce(signup_date >= DATE '2026-01-01' - INTERVAL 730 DAY, false) THEN 'recent_signup' END,
                    CASE WHEN NOT coalesce(country IN ('US', 'CA', 'UK', 'AU'), false) THEN 'valid_country' END,
                    CASE WHEN NOT coalesce(email_normalized IS NOT NULL AND (email_normalized LIKE '%@%' OR email_normalized LIKE 'customer_%'), false) THEN 'valid_email' END],
                   lambda x: x IS NOT NULL) AS flags
FROM c
