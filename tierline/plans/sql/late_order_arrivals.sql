WITH o AS (
  SELECT order_date, CAST(date_diff('day', order_date, CAST(created_at AS DATE)) AS INTEGER) AS delay
  FROM bronze_orders
)
SELECT order_date, count(*) AS total_rows, count(*) FILTER (WHERE delay >= 2) AS late_rows,
       max(delay) AS max_delay_days,
       CAST(count(*) FILTER (WHERE delay >= 2) AS DOUBLE) / count(*) AS late_share
FROM o GROUP BY order_date
