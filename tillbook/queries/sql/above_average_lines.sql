SELECT order_id, customer_name, product_name, sales, profit
FROM (SELECT * FROM sales_orders QUALIFY sales * count(sales) OVER () > sum(sales) OVER ())
JOIN customers USING (customer_id) JOIN products USING (product_id)
ORDER BY sales DESC, row_id LIMIT 20
