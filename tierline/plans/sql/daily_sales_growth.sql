WITH d AS {{gold_daily_sales}}
SELECT order_date,
       lag(order_date) OVER (ORDER BY order_date) AS previous_order_date,
       total_revenue, total_orders,
       CAST(CASE WHEN lag(total_revenue) OVER (ORDER BY order_date) <> 0
            THEN (CAST(total_revenue AS DOUBLE) - lag(total_revenue) OVER (ORDER BY order_date))
                 / lag(total_revenue) OVER (ORDER BY order_date) * 100 END AS DOUBLE) AS revenue_growth_pct,
       CAST(CASE WHEN lag(total_orders) OVER (ORDER BY order_date) <> 0
            THEN (CAST(total_orders AS DOUBLE) - lag(total_orders) OVER (ORDER BY order_date))
                 / lag(total_orders) OVER (ORDER BY order_date) * 100 END AS DOUBLE) AS orders_growth_pct
FROM d
