WITH loaded AS ({{accepted_records}}),
areas AS ({{build_regions order_extract=loaded}}),
accounts AS (SELECT DISTINCT ON (customer_id) customer_id, region_id FROM loaded JOIN areas USING (region_name) ORDER BY record_no),
articles AS (SELECT DISTINCT ON (product_id) product_id, category, sub_category FROM loaded ORDER BY record_no),
first_lines AS (SELECT DISTINCT ON (row_id) {{line_columns}} FROM loaded ORDER BY record_no),
discounted AS ({{adjust_discount sales_orders=first_lines customers=accounts regions=areas products=articles}})
SELECT dashboard.*, avg_discount AS report_avg_discount
FROM ({{kpi_dashboard sales_orders=discounted customers=accounts regions=areas products=articles}}) dashboard
LEFT JOIN ({{sales_report sales_orders=discounted customers=accounts regions=areas products=articles}}) report
    ON year = 2016 AND report.region_name = dashboard.region_name AND report.category IS NOT DISTINCT FROM dashboard.category
