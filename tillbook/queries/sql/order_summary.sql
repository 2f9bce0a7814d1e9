SELECT *, if(total_sales IS NULL, NULL, rank() OVER (ORDER BY total_sales DESC NULLS LAST)) AS sales_rank
FROM (
    SELECT order_id, min(order_date) AS order_date, max(ship_date) AS last_ship_date, count(*) AS line_count,
        count(DISTINCT product_id) AS product_count,
        sum(sales)::DECIMAL(20, 4) AS total_sales, sum(profit)::DECIMAL(20, 4) AS total_profit
    FROM sales_orders GROUP BY order_id
)
