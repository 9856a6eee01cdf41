-- Rows written to each of the nine tables, as each table's own statement gives them.
SELECT 'bronze_customers' AS dataset, 'bronze' AS layer, (SELECT count(*) FROM bronze_customers) AS rows_written
UNION ALL SELECT 'bronze_products', 'bronze', (SELECT count(*) FROM bronze_products)
UNION ALL SELECT 'bronze_orders', 'bronze', (SELECT count(*) FROM bronze_orders)
UNION ALL SELECT 'silver_customers_clean', 'silver', (SELECT count(*) FROM {{silver_customers_clean}})
UNION ALL SELECT 'silver_products_clean', 'silver', (SELECT count(*) FROM {{silver_products_clean}})
UNION ALL SELECT 'silver_orders_clean', 'silver', (SELECT count(*) FROM {{silver_orders_clean}})
UNION ALL SELECT 'gold_customer_summary', 'gold', (SELECT count(*) FROM {{gold_customer_summary}})
UNION ALL SELECT 'gold_daily_sales', 'gold', (SELECT count(*) FROM {{gold_daily_sales}})
UNION ALL SELECT 'gold_product_performance', 'gold', (SELECT count(*) FROM {{gold_product_performance}})
