-- The extract with typed fields. bad_columns is null for a valid record.
SELECT record_no, file_name, bad_columns,
    field['row_id']::BIGINT AS row_id, field['order_id'] AS order_id,
    field['order_date']::DATE AS order_date, field['ship_date']::DATE AS ship_date, field['ship_mode'] AS ship_mode,
    field['customer_id'] AS customer_id, field['customer_name'] AS customer_name, field['segment'] AS segment,
    field['city'] AS city, field['state'] AS state, field['postal_code'] AS postal_code,
    field['region_name'] AS region_name, field['product_id'] AS product_id, field['category'] AS category,
    field['sub_category'] AS sub_category, field['product_name'] AS product_name,
    (field['sales']::BIGINT * 0.0001)::DECIMAL(10, 4) AS sales, field['quantity']::INTEGER AS quantity,
    (field['discount']::BIGINT * 0.01)::DECIMAL(4, 2) AS discount,
    (field['profit']::BIGINT * 0.0001)::DECIMAL(10, 4) AS profit
FROM (
    SELECT record_no, file_name, map_from_entries(list((column_name, canonical))) AS field,
        string_agg(column_name, ',' ORDER BY column_name)
            FILTER (is_missing OR is_disallowed OR type_fault IS NOT NULL) AS bad_columns
    FROM ({{extract_fields}})
    GROUP BY ALL
)
