WITH c AS (
  SELECT lower(trim(email, ' ')) AS e, country, signup_date FROM bronze_customers
),
p AS (
  SELECT product_id, price FROM bronze_products
),
sp AS {{silver_products_clean}},
o AS (
  SELECT o.quantity, o.status FROM bronze_orders o JOIN sp ON o.product_id = sp.product_id
)
SELECT 'customers' AS dataset, 'valid_email' AS rule, 'drop' AS action, count(*) AS checked_rows,
       count(*) FILTER (WHERE NOT coalesce(e IS NOT NULL AND (e LIKE '%@%' OR e LIKE 'customer_%'), false)) AS violations FROM c
UNION ALL SELECT 'customers', 'valid_country', 'drop', count(*),
       count(*) FILTER (WHERE NOT coalesce(country IN ('US', 'CA', 'UK', 'AU'), false)) FROM c
UNION ALL SELECT 'customers', 'recent_signup', 'warn', count(*),
       count(*) FILTER (WHERE NOT coalesce(signup_date >= DATE '2026-01-01' - INTERVAL 730 DAY, false)) FROM c
UNION ALL SELECT 'products', 'valid_price', 'drop', count(*), count(*) FILTER (WHERE NOT coalesce(price > 0, false)) FROM p
UNION ALL SELECT 'products', 'required_product_id', 'fail', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM p
UNION ALL SELECT 'products', 'reasonable_price', 'warn', count(*), count(*) FILTER (WHERE NOT coalesce(price < 10000, false)) FROM p
UNION ALL SELECT 'orders', 'valid_quantity', 'drop', count(*), count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) FROM o
UNION ALL SELECT 'orders', 'valid_status', 'drop', count(*),
       count(*) FILTER (WHERE NOT coalesce(status IN ('completed', 'pending', 'cancelled'), false)) FROM o
UNION ALL SELECT 'orders', 'completed_orders', 'warn', count(*), count(*) FILTER (WHERE NOT coalesce(status = 'completed', false)) FROM o
