WITH d AS (SELECT DISTINCT * FROM bronze_orders)
SELECT o.order_id, count(*) AS rows,
       (SELECT count(*) FROM d WHERE d.order_id = o.order_id) AS distinct_rows,
       count(DISTINCT created_at) AS versions,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       (count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END)) >= 2 AS status_changed
FROM bronze_orders o
GROUP BY o.order_id
HAVING count(*) >= 2
