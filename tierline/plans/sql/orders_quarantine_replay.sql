-- Orders that only their status keeps out of the silver table, priced with the status put right.
WITH p AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, category, price AS unit_price
  FROM bronze_products
  WHERE coalesce(price > 0, false)
),
o AS (
  SELECT * REPLACE (lower(trim(status, ' ')) AS status)
  FROM bronze_orders
  WHERE status NOT IN ('completed', 'pending', 'cancelled')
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
FROM o JOIN p ON o.product_id = p.product_id
WHERE o.quantity > 0 AND o.status IN ('completed', 'pending', 'cancelled')
