SELECT region_name, category, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_qty,
    {{money_totals}}, {{mean_discount}} AS avg_discount
FROM ({{reported_lines}}) WHERE year(order_date) = 2016 GROUP BY ALL
