-- Deleting customers and products comes last and spares those with lines, so it cannot show here.
WITH more_accounts AS (SELECT * EXCLUDE change_id FROM ({{insert_customers}})),
more_articles AS ({{insert_products}}),
more_lines AS (
    SELECT * FROM sales_orders
    UNION ALL
    SELECT DISTINCT {{line_columns}} FROM order_changes WHERE change_id IN (
        SELECT change_id FROM ({{insert_order_lines customers=more_accounts products=more_articles}}) WHERE outcome = 'inserted')
),
moved_accounts AS ({{update_customers customers=more_accounts}}),
corrected AS ({{update_order_lines sales_orders=more_lines}}),
discounted AS ({{adjust_discount sales_orders=corrected customers=moved_accounts products=more_articles}}),
audited AS (SELECT row_id, count(*) AS entries FROM ({{stream_audit_log sales_orders=more_lines}}) GROUP BY ALL)
SELECT {{line_columns}}, city, state, product_name, coalesce(entries, 0) AS audit_entries
FROM ({{delete_order_lines sales_orders=discounted}})
LEFT JOIN moved_accounts USING (customer_id) LEFT JOIN more_articles USING (product_id) LEFT JOIN audited USING (row_id)
