WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY total_sales DESC) AS sales_rank
    FROM (
        SELECT customer_id, year(order_date)::INTEGER AS year, sum(sales)::DECIMAL(20, 4) AS total_sales
        FROM sales_orders JOIN customers USING (customer_id) WHERE sales IS NOT NULL GROUP BY ALL
    )
)
SELECT now.*, old.sales_rank - now.sales_rank AS places_gained
FROM ranked now LEFT JOIN ranked old ON old.customer_id = now.customer_id AND old.year + 1 = now.year
