SELECT 'customers' AS table_name, customer_id AS parent_id, first_change_id, count(*) AS referencing_lines
FROM (SELECT customer_id, min(change_id) AS first_change_id FROM customer_changes WHERE op = 'delete' GROUP BY ALL)
JOIN customers USING (customer_id) JOIN sales_orders USING (customer_id) GROUP BY ALL
UNION ALL
SELECT 'products', product_id, first_change_id, count(*)
FROM (SELECT product_id, min(change_id) AS first_change_id FROM product_changes WHERE op = 'delete' GROUP BY ALL)
JOIN products USING (product_id) JOIN sales_orders USING (product_id) GROUP BY ALL
