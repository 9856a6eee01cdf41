WITH p AS (
  SELECT product_id, trim(product_name, ' ') AS product_name_clean, category, tier, price,
         CAST(CAST(price AS DECIMAL(18,3)) * CAST(0.6 AS DECIMAL(2,1)) AS DECIMAL(10,2)) AS estimated_cost,
         created_at
  FROM bronze_products
)
SELECT product_id, product_name_clean, category, tier, price,
       CASE WHEN price >= 1000 THEN 'high' WHEN price >= 500 THEN 'medium' ELSE 'low' END AS price_tier_flag,
       estimated_cost,
       CAST(price - estimated_cost AS DECIMAL(10,2)) AS estimated_margin,
       CAST(round(CAST(price - estimated_cost AS DECIMAL(38,12)) * 100 / price, 2) AS DECIMAL(17,2)) AS margin_percent,
       created_at
FROM p
WHERE coalesce(price > 0, false)
