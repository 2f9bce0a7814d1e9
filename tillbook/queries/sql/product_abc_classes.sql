SELECT * EXCLUDE everything,
    CASE
        WHEN 100 * (cumulative_sales - total_sales) < 80 * everything THEN 'A'
        WHEN 100 * (cumulative_sales - total_sales) < 95 * everything THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS position,
        (sum(total_sales) OVER best_first)::DECIMAL(30, 4) AS cumulative_sales, sum(total_sales) OVER () AS everything
    FROM (
        SELECT product_id, sum(sales)::DECIMAL(20, 4) AS total_sales
        FROM sales_orders JOIN products USING (product_id) GROUP BY ALL HAVING sum(sales) > 0
    )
    WINDOW best_first AS (ORDER BY total_sales DESC, product_id)
)
