SELECT table_name, member_id, member_name, delete_refused FROM (
    SELECT 'customers' AS table_name, customer_id AS member_id, customer_name AS member_name,
        (customer_id IN (SELECT customer_id FROM customer_changes WHERE op = 'delete')) IS true AS delete_refused,
        customer_id IN (SELECT customer_id FROM sales_orders) AS in_use
    FROM customers
    UNION ALL
    SELECT 'products', product_id, product_name,
        (product_id IN (SELECT product_id FROM product_changes WHERE op = 'delete')) IS true,
        product_id IN (SELECT product_id FROM sales_orders)
    FROM products
) WHERE in_use OR NOT delete_refused
