SELECT order_id, created_at, customer_id, product_id, order_date,
       customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL) AS missing_customer,
       product_id IS NULL OR product_id NOT IN (SELECT product_id FROM bronze_products WHERE product_id IS NOT NULL) AS missing_product
FROM bronze_orders
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL)
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM bronze_products WHERE product_id IS NOT NULL)
