SELECT if(row_id IS NULL, 'null_key', 'duplicate_key') AS rule, row_id, count(*) AS occurrences,
    count(DISTINCT file_name) AS file_count, min(record_no) AS first_record_no
FROM ({{typed_records}}) GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1
