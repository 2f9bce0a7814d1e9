WITH typed AS ({{typed_records}}),
files AS (
    SELECT file_name, min(record_no) AS turn, count(*) AS rows_read, count(bad_columns) AS invalid_rows
    FROM typed GROUP BY ALL
),
first_holders AS (
    SELECT kind, arg_min(file_name, turn) AS file_name
    FROM (
        SELECT file_name, turn, row_id::VARCHAR AS row_id, customer_id, product_id, region_name
        FROM typed JOIN files USING (file_name) WHERE invalid_rows = 0
    ) UNPIVOT (id FOR kind IN (row_id, customer_id, product_id, region_name))
    GROUP BY kind, id
)
SELECT file_name, if(invalid_rows = 0, 'loaded', 'refused') AS status, rows_read, invalid_rows,
    count(*) FILTER (kind = 'row_id') AS lines_added, count(*) FILTER (kind = 'customer_id') AS customers_added,
    count(*) FILTER (kind = 'product_id') AS products_added, count(*) FILTER (kind = 'region_name') AS regions_added
FROM files LEFT JOIN first_holders USING (file_name) GROUP BY ALL
