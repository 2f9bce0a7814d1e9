WITH steps AS (
    SELECT request.change_id, row_id, request.changed_at, request.changed_by,
        line.sales AS stored_sales, line.profit AS stored_profit,
        coalesce(last_value(if(list_contains(set_columns, 'sales'), [request.sales], NULL) IGNORE NULLS) OVER so_far,
            [line.sales])[1] AS new_sales,
        coalesce(last_value(if(list_contains(set_columns, 'profit'), [request.profit], NULL) IGNORE NULLS) OVER so_far,
            [line.profit])[1] AS new_profit
    FROM (SELECT DISTINCT * FROM order_changes WHERE op = 'update') request JOIN sales_orders line USING (row_id)
    WINDOW so_far AS (PARTITION BY row_id ORDER BY change_id)
),
entries AS (
    SELECT *, lag(new_sales, 1, stored_sales) OVER so_far AS old_sales,
        lag(new_profit, 1, stored_profit) OVER so_far AS old_profit
    FROM steps WINDOW so_far AS (PARTITION BY row_id ORDER BY change_id)
)
SELECT change_id, (SELECT coalesce(max(log_id), 0) FROM sales_audit_log) + row_number() OVER (ORDER BY change_id) AS log_id,
    row_id, old_sales, new_sales, old_profit, new_profit, changed_at, changed_by
FROM entries WHERE old_sales IS DISTINCT FROM new_sales
