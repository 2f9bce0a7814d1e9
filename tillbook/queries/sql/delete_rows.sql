SELECT * FROM sales_orders ANTI JOIN ({{double_entered_lines}}) USING (row_id)
