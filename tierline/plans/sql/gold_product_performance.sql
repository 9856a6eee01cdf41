WITH so AS {{silver_orders_clean}},
sp AS {{silver_products_clean}},
m AS (
  SELECT product_id, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(order_amount) * 100 AS HUGEINT) AS cents,
         count(DISTINCT customer_id) AS unique_customers
  FROM so WHERE is_completed = 1
  GROUP BY product_id
),
j AS (
  SELECT m.*, sp.product_name_clean AS product_name, sp.category, sp.tier, sp.price, sp.margin_percent,
         CAST(units * CAST(sp.estimated_margin * 100 AS HUGEINT) AS HUGEINT) AS profit_cents
  FROM m JOIN sp ON m.product_id = sp.product_id
)
SELECT product_id, product_name, category, tier, price,
       CAST(n AS BIGINT) AS total_orders,
       units AS total_units_sold,
       CAST(cents / 100 AS DECIMAL(20,2)) AS total_revenue,
       CAST(profit_cents / 100 AS DECIMAL(20,2)) AS total_profit,
       CAST(((2 * cents * 10000 + n) // (2 * n)) / 1000000 AS DECIMAL(14,6)) AS avg_order_value,
       unique_customers,
       CAST(((2 * cents + units) // (2 * units)) / 100 AS DECIMAL(10,2)) AS revenue_per_unit,
       CAST(CASE WHEN profit_cents >= 0 THEN (2 * profit_cents + units) // (2 * units)
                 ELSE -((2 * (-profit_cents) + units) // (2 * units)) END / 100 AS DECIMAL(10,2)) AS profit_per_unit,
       margin_percent,
       CAST(row_number() OVER (ORDER BY cents DESC, product_id) AS INTEGER) AS revenue_rank_overall,
       CAST(row_number() OVER (PARTITION BY category ORDER BY cents DESC, product_id) AS INTEGER) AS revenue_rank_in_category
FROM j
