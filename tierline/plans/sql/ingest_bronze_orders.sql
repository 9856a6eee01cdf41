-- Every delivered order row, repeats and corrections included, unchanged.
SELECT order_id, customer_id, product_id, quantity, order_date, status, created_at FROM bronze_orders
