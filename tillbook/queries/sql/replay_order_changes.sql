-- A line's last life begins with its stored row or its first sound insert after its last delete.
WITH last_deletes AS (SELECT row_id, max(change_id) AS deleted_at FROM order_changes WHERE op = 'delete' GROUP BY ALL),
births AS (
    SELECT DISTINCT ON (row_id) * EXCLUDE deleted_at FROM (
        SELECT *, NULL::BIGINT AS born_at FROM sales_orders
        UNION ALL SELECT {{line_columns}}, change_id FROM order_changes WHERE op = 'insert' AND {{line_fault}} IS NULL
    ) LEFT JOIN last_deletes USING (row_id)
    WHERE deleted_at IS NULL OR born_at > deleted_at
    ORDER BY born_at NULLS FIRST
),
later_updates AS (
    SELECT request.* FROM order_changes request JOIN births USING (row_id)
    WHERE op = 'update' AND (born_at IS NULL OR change_id > born_at)
)
SELECT {{line_columns}}, coalesce(updated_at, born_at) AS last_change_id
FROM ({{update_order_lines sales_orders=births order_changes=later_updates}})
LEFT JOIN (SELECT row_id, max(change_id) AS updated_at FROM later_updates GROUP BY ALL) USING (row_id)
