WITH csv AS ({{csv_extract}}), csv_fields AS (SELECT * EXCLUDE malformed FROM csv)
SELECT typed.record_no, typed.file_name, csv.malformed, typed.* EXCLUDE (record_no, file_name, bad_columns)
FROM ({{typed_records order_extract=csv_fields}}) typed JOIN csv USING (record_no)
