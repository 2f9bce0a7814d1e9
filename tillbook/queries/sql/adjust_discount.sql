WITH reached AS (SELECT row_id, discount FROM ({{reported_lines}}) WHERE category = 'Technology' AND region_name = 'West')
SELECT * REPLACE (if(
    row_id IN (SELECT row_id FROM reached) AND NOT EXISTS (SELECT * FROM reached WHERE discount > 99.94),
    discount + 0.05, discount)::DECIMAL(4, 2) AS discount)
FROM sales_orders
