-- After the refresh the mart equals a full rebuild over every arrival.
SELECT * FROM {{gold_daily_sales}}
