-- Margins are divided as whole numbers with twenty places, because DuckDB divides decimals as floats.
SELECT region_name, category, year(order_date)::INTEGER AS year,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers, {{money_totals}},
    (sign(sum(margin)) * ((abs(sum(margin)) // nullif(count(margin), 0) + 500000000000000002) // 1000000000000000000) * 0.01)
        ::DECIMAL(19, 2) AS avg_profit_margin_pct
FROM (
    SELECT *, (profit * 10000)::HUGEINT * 10000000000000000000000 // nullif(sales * 10000, 0)::HUGEINT AS margin
    FROM ({{reported_lines}})
) GROUP BY ALL
