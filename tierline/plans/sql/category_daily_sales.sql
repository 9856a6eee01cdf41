WITH so AS {{silver_orders_clean}},
c AS (
  SELECT order_date, category, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue
  FROM so WHERE is_completed = 1 GROUP BY order_date, category
)
SELECT order_date, category, total_orders, total_units_sold, total_revenue,
       CAST(CASE WHEN sum(total_revenue) OVER (PARTITION BY order_date) <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER (PARTITION BY order_date) AS DOUBLE) END AS DOUBLE) AS revenue_share
FROM c
