WITH so AS {{silver_orders_clean}},
sp AS {{silver_products_clean}}
SELECT sp.price_tier_flag, sp.tier, count(*) AS total_orders, CAST(sum(so.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(so.order_amount) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT so.product_id) AS products_sold, count(DISTINCT so.customer_id) AS unique_customers
FROM so JOIN sp ON so.product_id = sp.product_id
WHERE so.is_completed = 1
GROUP BY sp.price_tier_flag, sp.tier
