SELECT year(order_date)::INTEGER AS year, sub_category, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    {{mean_discount}} AS avg_discount_before, {{mean_discount discount=raised}} AS avg_discount_after,
    sum(profit)::DECIMAL(20, 4) AS total_profit,
    fsum(if(discount < 1, 0.05 * sales / (1 - discount), NULL)) AS implied_cost
FROM (SELECT *, discount + 0.05 AS raised FROM ({{reported_lines}}))
WHERE discount IS NOT NULL AND category = 'Technology' AND region_name = 'West' GROUP BY ALL
