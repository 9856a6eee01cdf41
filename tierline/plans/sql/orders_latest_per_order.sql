SELECT order_id, customer_id, product_id, quantity, order_date, status, created_at
FROM bronze_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
