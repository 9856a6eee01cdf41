-- The stream's sink holds exactly the cleansed orders, repeats kept.
SELECT * FROM {{silver_orders_clean}}
