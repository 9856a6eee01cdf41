SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.order_date, o.status, o.created_at,
       d.price AS unit_price, d.created_at AS price_delivered_at,
       CAST(o.quantity * d.price AS DECIMAL(21,2)) AS order_amount
FROM bronze_orders o
LEFT JOIN LATERAL (
    SELECT p.price, p.created_at FROM product_deliveries p
    WHERE p.product_id = o.product_id AND p.price > 0 AND CAST(p.created_at AS DATE) <= o.order_date
    ORDER BY p.created_at DESC LIMIT 1
) d ON TRUE
