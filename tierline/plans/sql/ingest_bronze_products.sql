-- Every delivered catalog row, unchanged.
SELECT product_id, product_name, category, tier, price, created_at FROM bronze_products
