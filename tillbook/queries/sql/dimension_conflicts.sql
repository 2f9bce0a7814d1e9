WITH typed AS ({{typed_records}}),
cells AS (
    SELECT 'customers' AS table_name, customer_id AS member_id, record_no, column_name, value
    FROM typed UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_name, segment, city, state, postal_code, region_name))
    UNION ALL
    SELECT 'products', product_id, record_no, column_name, value
    FROM typed UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_name, category, sub_category))
)
SELECT table_name, member_id, column_name, kept_value, count(DISTINCT [value]) AS distinct_values,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS overruled_rows
FROM (
    SELECT *, first_value(value) OVER (PARTITION BY table_name, member_id, column_name ORDER BY record_no) AS kept_value
    FROM cells WHERE member_id IS NOT NULL
)
GROUP BY ALL HAVING distinct_values > 1
