SELECT lookup, row_id, order_date, customer_id, product_id, sales FROM (
    SELECT 'date' AS lookup, * FROM sales_orders WHERE year(order_date) = 2016
    UNION ALL SELECT 'customer', * FROM sales_orders WHERE customer_id = 'CU-000000001'
    UNION ALL SELECT 'product', * FROM sales_orders WHERE product_id = 'PR-000000001'
    UNION ALL
    SELECT 'region', * FROM sales_orders
    WHERE customer_id IN (SELECT customer_id FROM customers JOIN regions USING (region_id) WHERE region_name = 'West')
)
