SELECT record_no, file_name, row_id AS delivered_row_id,
    (SELECT coalesce(max(row_id), 0) FROM sales_orders) + row_number() OVER (ORDER BY record_no) AS row_id
FROM order_extract
