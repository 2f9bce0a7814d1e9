SELECT *, count(*) AS occurrences FROM (
    SELECT 'regions' AS table_name, 'region_name' AS column_name, region_name AS value FROM regions
    UNION ALL SELECT 'customers', 'customer_name', customer_name FROM customers
    UNION ALL SELECT 'products', 'product_name', product_name FROM products
) GROUP BY ALL HAVING count(value) > 1
