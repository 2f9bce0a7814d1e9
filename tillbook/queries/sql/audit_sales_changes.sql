SELECT (SELECT coalesce(max(log_id), 0) FROM sales_audit_log) + row_number() OVER (ORDER BY row_id) AS log_id, row_id,
    earlier.sales AS old_sales, later.sales AS new_sales, earlier.profit AS old_profit, later.profit AS new_profit,
    TIMESTAMP '2018-01-01 00:00:00' AS changed_at, 'nightly_batch' AS changed_by
FROM sales_orders earlier JOIN order_snapshot later USING (row_id)
WHERE earlier.sales IS DISTINCT FROM later.sales
