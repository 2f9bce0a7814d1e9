SELECT DISTINCT ON (row_id) {{line_columns}}
FROM ({{typed_records}}) WHERE row_id IS NOT NULL ORDER BY record_no
