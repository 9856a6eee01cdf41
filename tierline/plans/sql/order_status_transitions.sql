WITH versions AS (
    SELECT DISTINCT order_id, created_at, status FROM bronze_orders
), numbered AS (
    SELECT *, row_number() OVER w AS n, lag(status) OVER w AS before FROM versions
    WINDOW w AS (PARTITION BY order_id ORDER BY created_at)
), stays AS (
    SELECT order_id, created_at, status, row_number() OVER (PARTITION BY order_id ORDER BY created_at) AS stay
    FROM numbered WHERE n = 1 OR before IS DISTINCT FROM status
), moves AS (
    SELECT a.status AS from_status, b.status AS to_status,
           (epoch_us(b.created_at) - epoch_us(a.created_at)) / 3.6e9 AS hours
    FROM stays a JOIN stays b ON a.order_id = b.order_id AND b.stay = a.stay + 1
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM moves GROUP BY ALL
