-- All lines with their members once the records in the relation "loaded" are added to the stored tables.
WITH all_regions AS ({{extend_regions order_extract=loaded}}),
all_customers AS (
    SELECT customer_id, customer_name, postal_code, region_id FROM customers
    UNION ALL
    (SELECT DISTINCT ON (customer_id) customer_id, customer_name, postal_code, region_id
    FROM loaded ANTI JOIN customers USING (customer_id) JOIN all_regions USING (region_name) ORDER BY record_no)
),
all_products AS (
    SELECT product_id, product_name, category FROM products
    UNION ALL
    (SELECT DISTINCT ON (product_id) product_id, product_name, category
    FROM loaded ANTI JOIN products USING (product_id) ORDER BY record_no)
),
all_lines AS (
    SELECT *, false AS is_new FROM sales_orders
    UNION ALL
    (SELECT DISTINCT ON (row_id) {{line_columns}}, true FROM loaded ANTI JOIN sales_orders USING (row_id) ORDER BY record_no)
)
SELECT all_lines.*, customer_name, postal_code, region_id, region_name, country, product_name, category
FROM all_lines
LEFT JOIN all_customers USING (customer_id) LEFT JOIN all_regions USING (region_id) LEFT JOIN all_products USING (product_id)
