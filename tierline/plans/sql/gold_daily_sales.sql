WITH so AS {{silver_orders_clean}},
d AS (
  SELECT order_date, count(*) AS n,
         CAST(sum(order_amount) * 100 AS HUGEINT) AS cents,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         count(DISTINCT customer_id) AS unique_customers,
         count(DISTINCT product_id) AS unique_products
  FROM so WHERE is_completed = 1
  GROUP BY order_date
),
w AS (
  SELECT *,
         sum(cents) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_cents,
         sum(n) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_orders,
         sum(cents) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS win_cents,
         count(*) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS win_rows
  FROM d
)
SELECT order_date,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CAST(n AS BIGINT) AS total_orders,
       CAST(cents / 100 AS DECIMAL(20,2)) AS total_revenue,
       CAST(((2 * cents * 10000 + n) // (2 * n)) / 1000000 AS DECIMAL(14,6)) AS avg_order_value,
       total_units_sold, unique_customers, unique_products,
       CAST(cum_cents / 100 AS DECIMAL(30,2)) AS cumulative_revenue,
       CAST(cum_orders AS BIGINT) AS cumulative_orders,
       CAST(((2 * win_cents * 10000 + win_rows) // (2 * win_rows)) / 1000000 AS DECIMAL(24,6)) AS revenue_7day_moving_avg,
       CAST(CASE WHEN unique_customers > 0 THEN ((2 * cents + unique_customers) // (2 * unique_customers)) / 100 END AS DECIMAL(10,2)) AS revenue_per_customer,
       CAST(((2 * cents + n) // (2 * n)) / 100 AS DECIMAL(10,2)) AS revenue_per_order
FROM w
ORDER BY order_date
