SELECT min(record_no) AS first_record_no, customer_id, customer_name, segment, city, state, postal_code, region_name,
    count(*) AS occurrences
FROM ({{typed_records}}) GROUP BY ALL
