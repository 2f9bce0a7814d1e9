WITH flat AS (
    SELECT *, [order_id, ship_mode, customer_id, customer_name, segment, city, state, postal_code, region_name,
        product_id, category, sub_category, product_name] AS texts
    FROM sales_orders
    LEFT JOIN customers USING (customer_id) LEFT JOIN regions USING (region_id) LEFT JOIN products USING (product_id)
),
written AS (
    SELECT *, [if(trim(text, ' ') = '', NULL, regexp_replace(text, '[^\x00-\xFF]', '?', 'g')) FOR text IN texts] AS back
    FROM flat
)
SELECT row_id, back[1] AS order_id, order_date, ship_date, back[2] AS ship_mode, back[3] AS customer_id,
    back[4] AS customer_name, back[5] AS segment, back[6] AS city, back[7] AS state, back[8] AS postal_code,
    back[9] AS region_name, back[10] AS product_id, back[11] AS category, back[12] AS sub_category,
    back[13] AS product_name, sales, quantity, discount, profit,
    regexp_matches(array_to_string(texts, ''), '[^\x00-\xFF]') AS lossy
FROM written
