SELECT ship_mode, year(order_date)::INTEGER AS year, count(*) AS line_count,
    count(*) FILTER (ship_date IS NULL) AS unshipped_lines, count(*) FILTER (ship_date < order_date) AS backdated_lines,
    avg(delay) AS avg_days,
    list(delay ORDER BY delay)[(50 * count(delay) + 99) // 100] AS median_days,
    list(delay ORDER BY delay)[(95 * count(delay) + 99) // 100] AS p95_days,
    max(delay) AS max_days
FROM (SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL)::INTEGER AS delay FROM sales_orders)
GROUP BY ALL
