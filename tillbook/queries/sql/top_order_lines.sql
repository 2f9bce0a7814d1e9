SELECT order_id, customer_name, product_name, sales, profit
FROM sales_orders JOIN customers USING (customer_id) JOIN products USING (product_id)
ORDER BY sales DESC NULLS FIRST, row_id LIMIT 10
