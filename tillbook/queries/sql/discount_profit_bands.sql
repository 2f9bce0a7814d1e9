SELECT category, discount, {{profit_category}} AS profit_category, count(*) AS line_count, {{money_totals}},
    ((20000 * count(*) + max(level_lines)) // (2 * max(level_lines)) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM (
    SELECT *, count(*) OVER (PARTITION BY category, discount) AS level_lines
    FROM sales_orders JOIN products USING (product_id)
) GROUP BY ALL
