WITH silver AS (
    WITH p AS (
      SELECT product_id, trim(product_name, ' ') AS product_name, category, price AS unit_price
      FROM bronze_products
      WHERE coalesce(price > 0, false)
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
    FROM bronze_orders o
    JOIN p ON o.product_id = p.product_id
    WHERE coalesce(o.quantity > 0, false)
      AND coalesce(o.status IN ('completed', 'pending', 'cancelled'), false)
), deliveries AS (
    SELECT DISTINCT product_id, created_at, price FROM product_deliveries WHERE price > 0
), priced AS (
    SELECT s.order_year, s.order_month, s.order_amount, s.quantity * (
        SELECT max_by(d.price, d.created_at) FROM deliveries d
        WHERE d.product_id = s.product_id AND CAST(d.created_at AS DATE) <= s.order_date
    ) AS placed_amount
    FROM silver s WHERE s.is_completed = 1
)
SELECT order_year, order_month, count(*) AS total_orders, count(*) - count(placed_amount) AS unpriced_orders,
       coalesce(sum(order_amount) FILTER (placed_amount IS NOT NULL), 0) AS catalog_revenue,
       coalesce(sum(placed_amount), 0) AS placed_revenue,
       coalesce(sum(order_amount - placed_amount), 0) AS repricing_effect
FROM priced GROUP BY ALL
