SELECT log_id, row_id,
    CASE WHEN next_id IS NOT NULL THEN 'gap' WHEN line.row_id IS NULL THEN 'line_gone' ELSE 'differs_from_table' END AS finding,
    new_sales AS logged_sales, if(next_id IS NULL, sales, next_sales) AS found_sales
FROM (
    SELECT *, lead(log_id) OVER trail AS next_id, lead(old_sales) OVER trail AS next_sales
    FROM sales_audit_log WHERE row_id IS NOT NULL WINDOW trail AS (PARTITION BY row_id ORDER BY log_id)
) LEFT JOIN sales_orders line USING (row_id)
WHERE finding = 'line_gone' OR found_sales IS DISTINCT FROM logged_sales
