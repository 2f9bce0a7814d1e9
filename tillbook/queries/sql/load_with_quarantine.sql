SELECT record_no, file_name,
    CASE
        WHEN bad_columns IS NOT NULL THEN 'quarantined'
        WHEN typed.row_id IN (SELECT row_id FROM sales_orders) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY typed.row_id, bad_columns ORDER BY record_no) > 1 THEN 'repeated'
        ELSE 'loaded'
    END AS outcome,
    if(bad_columns IS NULL, typed.row_id, NULL) AS row_id, bad_columns
FROM ({{typed_records}}) typed
