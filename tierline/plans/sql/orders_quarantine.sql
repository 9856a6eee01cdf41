WITH p AS (SELECT product_id FROM bronze_products WHERE coalesce(price > 0, false)),
c AS (
  SELECT o.* FROM bronze_orders o JOIN p ON o.product_id = p.product_id
),
f AS (
  SELECT order_id, customer_id, product_id, quantity, order_date, status, created_at,
         list_filter([CASE WHEN NOT coalesce(quantity > 0, false) THEN 'valid_quantity' END,
                      CASE WHEN NOT coalesce(status IN ('completed', 'pending', 'cancelled'), false) THEN 'valid_status' END],
                     lambda x: x IS NOT NULL) AS failed_rules
  FROM c
)
SELECT * FROM f WHERE len(failed_rules) > 0
