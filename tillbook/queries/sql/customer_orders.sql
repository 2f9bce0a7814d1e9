SELECT order_id, order_date, product_name, category, sales, profit
FROM sales_orders JOIN products USING (product_id) WHERE customer_id = 'CU-000000001'
