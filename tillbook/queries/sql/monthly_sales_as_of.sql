SELECT date_trunc('month', order_date)::DATE AS month, sum(amount_then)::DECIMAL(20, 4) AS sales_then,
    sum(sales)::DECIMAL(20, 4) AS sales_now, count(*) FILTER (amount_then IS DISTINCT FROM sales) AS restated_lines
FROM (
    SELECT *, if(log_id IS NULL, sales, old_sales) AS amount_then
    FROM sales_orders LEFT JOIN (
        SELECT DISTINCT ON (row_id) * FROM sales_audit_log WHERE changed_at >= TIMESTAMP '2017-01-01' ORDER BY log_id
    ) USING (row_id)
    WHERE order_date < DATE '2017-01-01'
) GROUP BY ALL
