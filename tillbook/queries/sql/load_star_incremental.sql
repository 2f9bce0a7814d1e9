WITH loaded AS ({{accepted_records}})
SELECT {{line_columns}}, is_new, customer_name, region_id, region_name, product_name FROM ({{lines_after_load}})
