WITH trails AS (
    SELECT row_id, first(old_sales ORDER BY log_id) AS first_sales, first(old_profit ORDER BY log_id) AS first_profit,
        last(new_sales ORDER BY log_id) AS last_sales, last(new_profit ORDER BY log_id) AS last_profit,
        if(bool_and((old_profit IS NULL) = (new_profit IS NULL)), coalesce(sum(new_profit - old_profit), 0), NULL) AS added
    FROM sales_audit_log WHERE changed_at >= TIMESTAMP '2017-01-01' GROUP BY row_id
)
SELECT (SELECT max(log_id) FROM sales_audit_log) + row_number() OVER (ORDER BY row_id) AS log_id, row_id,
    sales AS old_sales, first_sales AS new_sales, profit AS old_profit,
    CASE
        WHEN abs(profit - added) < 1000000 THEN profit - added
        WHEN profit IS NOT DISTINCT FROM last_profit THEN first_profit
        ELSE profit
    END::DECIMAL(10, 4) AS new_profit
FROM sales_orders JOIN trails USING (row_id)
WHERE sales IS NOT DISTINCT FROM last_sales AND sales IS DISTINCT FROM first_sales
