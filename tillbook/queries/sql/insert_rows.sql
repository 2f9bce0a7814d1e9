SELECT * FROM sales_orders
UNION ALL
SELECT * FROM order_snapshot ANTI JOIN sales_orders USING (row_id) WHERE {{line_fault}} IS NULL
