WITH lines AS (SELECT * FROM sales_orders WHERE ship_date IS NULL OR ship_date >= order_date),
ending AS (SELECT max(coalesce(ship_date, order_date)) AS last_day FROM lines),
days AS (
    SELECT ship_mode, unnest(generate_series(min(order_date), max(last_day), INTERVAL 1 DAY))::DATE AS day
    FROM lines, ending GROUP BY ship_mode
)
SELECT days.ship_mode, day,
    count(*) FILTER (order_date = day) AS lines_ordered, count(*) FILTER (ship_date = day) AS lines_shipped,
    count(*) FILTER (ship_date IS NULL OR ship_date > day) AS open_lines,
    coalesce(sum(sales) FILTER (ship_date IS NULL OR ship_date > day), 0)::DECIMAL(20, 4) AS open_sales
FROM days JOIN lines ON lines.ship_mode IS NOT DISTINCT FROM days.ship_mode AND order_date <= day
GROUP BY ALL
