SELECT * FROM sales_orders ANTI JOIN (SELECT row_id FROM order_changes WHERE op = 'delete') USING (row_id)
