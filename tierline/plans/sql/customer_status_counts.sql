WITH s AS {{gold_customer_summary}}
SELECT customer_segment, customer_status, count(*) AS customers, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(customer_lifetime_value) AS DECIMAL(30,2)) AS total_lifetime_value
FROM s GROUP BY customer_segment, customer_status
