WITH months AS (
    SELECT region_name, category, date_trunc('month', order_date)::DATE AS month, sum(sales) AS exact,
        sum(sales)::DECIMAL(19, 2) AS amount
    FROM ({{reported_lines}}) GROUP BY ALL
)
SELECT region_name, category, month, amount AS monthly_sales, running_total,
    {{growth}} AS growth_pct, {{growth base=year_ago}} AS yearly_growth_pct
FROM (
    SELECT *, (sum(exact) OVER series)::DECIMAL(19, 2) AS running_total, lag(amount) OVER series AS base,
        (SELECT past.amount FROM months past WHERE past.region_name = months.region_name
            AND past.category IS NOT DISTINCT FROM months.category AND past.month + INTERVAL 12 MONTH = months.month) AS year_ago
    FROM months WINDOW series AS (PARTITION BY region_name, category ORDER BY month)
)
