WITH lines AS (
    SELECT 'sales_orders' AS table_name, row_id::VARCHAR AS row_key, customer_id, product_id FROM sales_orders
    UNION SELECT 'order_snapshot', row_id::VARCHAR, customer_id, product_id FROM order_snapshot
    UNION SELECT 'order_changes', change_id::VARCHAR, customer_id, product_id FROM order_changes
),
accounts AS (
    SELECT 'customers' AS table_name, customer_id AS row_key, region_id FROM customers
    UNION SELECT 'customer_changes', change_id::VARCHAR, region_id FROM customer_changes
)
SELECT * FROM (
    SELECT table_name, 'customer_id' AS column_name, row_key, customer_id AS value
    FROM lines ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT table_name, 'product_id', row_key, product_id FROM lines ANTI JOIN products USING (product_id)
    UNION ALL SELECT table_name, 'region_id', row_key, region_id::VARCHAR FROM accounts ANTI JOIN regions USING (region_id)
) WHERE value IS NOT NULL
