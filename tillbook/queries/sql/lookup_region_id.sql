SELECT record_no, customer_id, region_name, region_id
FROM ({{typed_records}}) LEFT JOIN regions USING (region_name)
