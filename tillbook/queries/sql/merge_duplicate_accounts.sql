WITH loaded AS (SELECT * FROM ({{typed_records}}) WHERE bad_columns IS NULL),
merged AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY group_id) AS survivor_id
    FROM ({{customer_identity_groups}})
    WHERE customer_id IN (SELECT customer_id FROM customers UNION ALL SELECT customer_id FROM loaded)
    QUALIFY customer_id <> survivor_id
)
SELECT customer_id, survivor_id, count(row_id) AS lines_moved
FROM merged LEFT JOIN ({{lines_after_load}}) USING (customer_id) GROUP BY ALL
