SELECT row_number() OVER (ORDER BY min(record_no)) AS region_id, region_name, 'United States' AS country
FROM order_extract WHERE trim(region_name, ' ') <> '' GROUP BY region_name
