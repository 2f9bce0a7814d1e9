SELECT customer_name, sum(sales)::DECIMAL(20, 4) AS total_sales
FROM sales_orders JOIN customers USING (customer_id) GROUP BY ALL
ORDER BY total_sales DESC NULLS FIRST, customer_name LIMIT 10
