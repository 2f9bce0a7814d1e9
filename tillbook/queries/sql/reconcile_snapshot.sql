SELECT row_id,
    CASE WHEN s.row_id IS NULL THEN 'added' WHEN e.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', concat_ws(',',
        if(s.order_id IS DISTINCT FROM e.order_id, 'order_id', NULL),
        if(s.order_date IS DISTINCT FROM e.order_date, 'order_date', NULL),
        if(s.ship_date IS DISTINCT FROM e.ship_date, 'ship_date', NULL),
        if(s.ship_mode IS DISTINCT FROM e.ship_mode, 'ship_mode', NULL),
        if(s.customer_id IS DISTINCT FROM e.customer_id, 'customer_id', NULL),
        if(s.product_id IS DISTINCT FROM e.product_id, 'product_id', NULL),
        if(s.sales IS DISTINCT FROM e.sales, 'sales', NULL),
        if(s.quantity IS DISTINCT FROM e.quantity, 'quantity', NULL),
        if(s.discount IS DISTINCT FROM e.discount, 'discount', NULL),
        if(s.profit IS DISTINCT FROM e.profit, 'profit', NULL)
    ), NULL) AS changed_columns,
    s.sales AS stored_sales, e.sales AS exported_sales
FROM sales_orders s FULL JOIN order_snapshot e USING (row_id)
WHERE changed_columns IS DISTINCT FROM ''
