SELECT change_id, row_id,
    CASE
        WHEN fault NOT LIKE 'unknown%' THEN fault
        WHEN row_id IN (SELECT row_id FROM sales_orders)
            OR change_id > min(change_id) FILTER (fault IS NULL) OVER (PARTITION BY row_id) THEN 'duplicate_key'
        ELSE coalesce(fault, 'inserted')
    END AS outcome
FROM (SELECT DISTINCT change_id, row_id, {{line_fault}} AS fault FROM order_changes WHERE op = 'insert')
