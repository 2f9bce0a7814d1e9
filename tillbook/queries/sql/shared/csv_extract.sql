-- The CSV records split into the twenty text fields, which are all null for a malformed record.
WITH decoded AS (
    SELECT record_no, file_name,
        coalesce(array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(raw_bytes), '..')], ''), '')
            AS line
    FROM csv_records
),
split AS (
    SELECT record_no, file_name,
        [if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2])
            FOR cell IN regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"|[^,]*),')] AS cells
    FROM decoded
),
titled AS (
    SELECT *, arg_min(cells, record_no) OVER (PARTITION BY file_name) AS titles FROM split
    QUALIFY record_no > min(record_no) OVER (PARTITION BY file_name)
),
located AS (
    SELECT *, [list_position(titles, title) FOR title IN [
        'Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID', 'Customer Name', 'Segment',
        'City', 'State', 'Postal Code', 'Region', 'Product ID', 'Category', 'Sub-Category', 'Product Name',
        'Sales', 'Quantity', 'Discount', 'Profit']] AS places
    FROM titled
),
judged AS (SELECT *, len(cells) <> len(titles) OR list_count(places) < 20 AS malformed FROM located)
SELECT record_no, file_name, malformed,
    f[1] AS row_id, f[2] AS order_id, f[3] AS order_date, f[4] AS ship_date, f[5] AS ship_mode,
    f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment, f[9] AS city, f[10] AS state,
    f[11] AS postal_code, f[12] AS region_name, f[13] AS product_id, f[14] AS category, f[15] AS sub_category,
    f[16] AS product_name, f[17] AS sales, f[18] AS quantity, f[19] AS discount, f[20] AS profit
FROM (SELECT *, if(malformed, NULL, [cells[place] FOR place IN places]) AS f FROM judged)
