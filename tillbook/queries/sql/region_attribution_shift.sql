SELECT credited_region, region_name AS shipped_region, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count, sum(sales)::DECIMAL(20, 4) AS total_sales
FROM (
    SELECT *, first_value(region_name) OVER (PARTITION BY customer_id ORDER BY record_no) AS credited_region
    FROM ({{typed_records}}) WHERE bad_columns IS NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY row_id)
) GROUP BY ALL
