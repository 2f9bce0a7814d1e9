WITH loaded AS (SELECT * FROM ({{typed_records}}) WHERE bad_columns IS NULL)
SELECT {{line_columns}}, customer_name, region_name, product_name FROM ({{lines_after_load}}) WHERE is_new
