SELECT record_no, column_name, file_name FROM ({{extract_fields}}) WHERE is_missing
