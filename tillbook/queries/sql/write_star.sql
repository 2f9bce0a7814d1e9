WITH shared AS (
    SELECT 'regions' AS table_name,
        length(rtrim(region_name, ' ')) > 20 OR length(rtrim(country, ' ')) > 50
        OR count(*) OVER (PARTITION BY region_name) > 1 AS is_bad
    FROM regions
    UNION ALL
    SELECT 'customers', region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions) OR NOT ({{customer_is_sound}})
    FROM customers
    UNION ALL SELECT 'products', NOT ({{product_is_sound}}) FROM products
    UNION ALL SELECT 'sales_audit_log', length(rtrim(changed_by, ' ')) > 50 FROM sales_audit_log
),
offered AS (
    SELECT unnest(['stored', 'snapshot']) AS candidate, * FROM shared
    UNION ALL SELECT 'stored', 'sales_orders', {{line_fault}} IS NOT NULL FROM sales_orders
    UNION ALL SELECT 'snapshot', 'sales_orders', {{line_fault}} IS NOT NULL FROM order_snapshot
),
tallies AS (
    SELECT candidate, table_name, count(offered.table_name) AS rows_offered, count(*) FILTER (is_bad) AS bad_rows
    FROM (
        SELECT candidate, unnest(['regions', 'customers', 'products', 'sales_orders', 'sales_audit_log']) AS table_name
        FROM (VALUES ('stored'), ('snapshot')) candidates(candidate)
    ) LEFT JOIN offered USING (candidate, table_name)
    GROUP BY ALL
)
SELECT *, if(sum(bad_rows) OVER (PARTITION BY candidate) = 0, rows_offered, 0) AS rows_written FROM tallies
