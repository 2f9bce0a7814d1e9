SELECT record_no, column_name, file_name, value FROM ({{extract_fields}}) WHERE is_disallowed
