SELECT DISTINCT ON (product_id) product_id, product_name, category, sub_category
FROM ({{typed_records}}) WHERE product_id IS NOT NULL ORDER BY record_no
