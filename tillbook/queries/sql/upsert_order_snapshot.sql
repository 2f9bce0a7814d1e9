WITH accepted AS (
    SELECT * FROM order_snapshot
    WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
),
different AS (SELECT * FROM accepted EXCEPT SELECT * FROM sales_orders)
SELECT *, if(row_id IN (SELECT row_id FROM sales_orders), 'updated', 'inserted') AS action FROM different
UNION ALL
SELECT *, 'unchanged' FROM sales_orders ANTI JOIN different USING (row_id)
