SELECT record_no, column_name, type_fault AS rule, value FROM ({{extract_fields}}) WHERE type_fault IS NOT NULL
