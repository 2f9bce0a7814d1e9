WITH valid AS (SELECT * FROM ({{typed_records}}) WHERE bad_columns IS NULL),
loaded_regions AS ({{extend_regions order_extract=valid}}),
loaded_customers AS (
    FROM customers
    UNION ALL
    (SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment, city, state, postal_code, region_id
    FROM valid ANTI JOIN customers USING (customer_id) JOIN loaded_regions USING (region_name) ORDER BY record_no)
),
loaded_products AS (
    FROM products
    UNION ALL
    (SELECT DISTINCT ON (product_id) product_id, product_name, category, sub_category
    FROM valid ANTI JOIN products USING (product_id) ORDER BY record_no)
),
loaded_lines AS (
    FROM sales_orders
    UNION ALL
    (SELECT DISTINCT ON (row_id) {{line_columns}} FROM valid ANTI JOIN sales_orders USING (row_id) ORDER BY record_no)
),
merged_customers AS ({{insert_customers customers=loaded_customers regions=loaded_regions}}),
merged_products AS ({{insert_products products=loaded_products}}),
merged_lines AS (
    SELECT {{line_columns}}
    FROM ({{upsert_order_snapshot sales_orders=loaded_lines customers=merged_customers products=merged_products}})
),
closed_lines AS (
    SELECT {{line_columns}}
    FROM ({{replay_order_changes sales_orders=merged_lines customers=merged_customers products=merged_products}})
),
-- The events that can give a line its sales or end its life, and whether the line existed just before each.
events AS (
    SELECT *, coalesce(lag(if(op = 'update', NULL, op = 'insert') IGNORE NULLS) OVER in_turn, false) AS existed
    FROM (
        SELECT row_id, NULL::BIGINT AS change_id, 'insert' AS op, sales FROM merged_lines
        UNION
        SELECT row_id, change_id, op, sales FROM order_changes
        WHERE op = 'delete' OR op = 'update' AND 'sales' IN set_columns
            OR op = 'insert' AND {{line_fault customers=merged_customers products=merged_products}} IS NULL
    )
    WINDOW in_turn AS (PARTITION BY row_id ORDER BY change_id NULLS FIRST)
),
entries AS (
    SELECT 0 AS made_in, row_id FROM sales_audit_log
    UNION ALL
    SELECT 2, row_id FROM loaded_lines JOIN merged_lines USING (row_id)
    WHERE loaded_lines.sales IS DISTINCT FROM merged_lines.sales
    UNION ALL
    (SELECT 3, row_id FROM events WHERE op = if(existed, 'update', 'insert')
    QUALIFY op = 'update' AND sales IS DISTINCT FROM lag(sales) OVER (PARTITION BY row_id ORDER BY change_id NULLS FIRST))
),
-- Only customers and products without lines are deleted, which changes no total.
staged AS (
    SELECT 0 AS step, *, row_id IN (SELECT row_id FROM ({{reported_lines}})) AS is_reported FROM sales_orders
    UNION ALL
    SELECT 1, *, customer_id IN (SELECT customer_id FROM loaded_customers JOIN loaded_regions USING (region_id))
        AND product_id IN (SELECT product_id FROM loaded_products)
    FROM loaded_lines
    UNION ALL
    SELECT *, customer_id IN (SELECT customer_id FROM merged_customers JOIN loaded_regions USING (region_id))
        AND product_id IN (SELECT product_id FROM merged_products)
    FROM (SELECT 2, * FROM merged_lines UNION ALL SELECT 3, * FROM closed_lines)
)
SELECT ['opening', 'loaded', 'merged', 'closed'][step + 1] AS stage, year(order_date)::INTEGER AS year,
    count(*) AS line_count, sum(sales)::DECIMAL(20, 4) AS total_sales, sum(profit)::DECIMAL(20, 4) AS total_profit,
    sum(sales) FILTER (is_reported)::DECIMAL(20, 4) AS reported_sales, sum(entry_count)::BIGINT AS audit_entries
FROM (
    SELECT *, (SELECT count(*) FROM entries WHERE entries.row_id = staged.row_id AND made_in <= step) AS entry_count
    FROM staged
)
GROUP BY ALL
