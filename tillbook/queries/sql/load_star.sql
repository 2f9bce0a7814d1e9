WITH csv_fields AS (SELECT * EXCLUDE malformed FROM ({{csv_extract}})),
loaded AS ({{accepted_records order_extract=csv_fields}})
SELECT line.*, customer_name, postal_code, region_id, region_name, country, product_name, category
FROM (SELECT DISTINCT ON (row_id) {{line_columns}} FROM loaded ORDER BY record_no) line
JOIN (SELECT DISTINCT ON (customer_id) customer_id, customer_name, postal_code, region_name FROM loaded ORDER BY record_no)
    USING (customer_id)
JOIN (SELECT DISTINCT ON (product_id) product_id, product_name, category FROM loaded ORDER BY record_no) USING (product_id)
JOIN ({{build_regions order_extract=loaded}}) USING (region_name)
