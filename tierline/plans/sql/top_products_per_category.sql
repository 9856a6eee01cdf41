WITH pp AS {{gold_product_performance}}
SELECT category, revenue_rank_in_category, product_id, product_name, total_revenue, total_units_sold, total_profit
FROM pp WHERE revenue_rank_in_category <= 10
