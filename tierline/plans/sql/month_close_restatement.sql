WITH months AS (
    SELECT DISTINCT date_trunc('month', order_date) + INTERVAL 1 MONTH AS close FROM bronze_orders
), known AS (
    SELECT m.close, o.order_id, max(o.created_at) AS created_at
    FROM months m JOIN bronze_orders o ON o.created_at < m.close GROUP BY ALL
), at_close AS (
    SELECT DISTINCT o.* FROM known k JOIN bronze_orders o USING (order_id, created_at)
    WHERE date_trunc('month', o.order_date) + INTERVAL 1 MONTH = k.close
), now AS (
    SELECT DISTINCT * FROM bronze_orders
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
), c AS (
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
    FROM at_close o
    JOIN p ON o.product_id = p.product_id
    WHERE coalesce(o.quantity > 0, false)
      AND coalesce(o.status IN ('completed', 'pending', 'cancelled'), false)
), n AS (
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
    FROM now o
    JOIN p ON o.product_id = p.product_id
    WHERE coalesce(o.quantity > 0, false)
      AND coalesce(o.status IN ('completed', 'pending', 'cancelled'), false)
), both_sides AS (
    SELECT order_year, order_month, 1 AS closed, 0 AS latest, order_amount FROM c WHERE is_completed = 1
    UNION ALL
    SELECT order_year, order_month, 0, 1, order_amount FROM n WHERE is_completed = 1
)
SELECT order_year, order_month,
       CAST(sum(closed) AS BIGINT) AS closed_orders, sum(closed * order_amount) AS closed_revenue,
       CAST(sum(latest) AS BIGINT) AS current_orders, sum(latest * order_amount) AS current_revenue,
       sum((latest - closed) * order_amount) AS revenue_change
FROM both_sides GROUP BY ALL
