WITH p AS (SELECT product_id FROM bronze_products WHERE coalesce(price > 0, false)),
o AS (
  SELECT CAST(o.created_at AS DATE) AS arrival_date, o.quantity, o.status, p.product_id IS NOT NULL AS matched
  FROM bronze_orders o LEFT JOIN p ON o.product_id = p.product_id
)
SELECT arrival_date,
       count(*) FILTER (WHERE matched) AS candidates,
       count(*) FILTER (WHERE matched AND NOT coalesce(quantity > 0, false)) AS bad_quantity,
       count(*) FILTER (WHERE matched AND NOT coalesce(status IN ('completed', 'pending', 'cancelled'), false)) AS bad_status,
       count(*) FILTER (WHERE matched AND NOT coalesce(status = 'completed', false)) AS not_completed,
       count(*) FILTER (WHERE NOT matched) AS unmatched
FROM o GROUP BY arrival_date
HAVING count(*) FILTER (WHERE matched) > 0
