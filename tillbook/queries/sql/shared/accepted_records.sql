-- The typed records of the files without an invalid record.
SELECT * FROM ({{typed_records}})
QUALIFY count(bad_columns) OVER (PARTITION BY file_name) = 0
