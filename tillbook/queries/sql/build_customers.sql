SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment, city, state, postal_code, region_id
FROM ({{typed_records}}) LEFT JOIN ({{build_regions}}) USING (region_name)
WHERE customer_id IS NOT NULL ORDER BY record_no
