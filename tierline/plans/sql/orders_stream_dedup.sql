-- The keyed sink holds each order's latest arrival.
SELECT * FROM {{orders_latest_per_order}}
