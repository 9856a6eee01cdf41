-- Compaction changes files, not rows: the table equals the cleansed orders.
SELECT * FROM {{silver_orders_clean}}
