SELECT * EXCLUDE spend, {{value_segment}} AS value_segment FROM (
    SELECT row_id, customer_id, order_date, row_number() OVER statement AS line_no,
        (sum(coalesce(sales, 0)) OVER statement)::DECIMAL(20, 4) AS running_sales, round(running_sales, 2) AS spend
    FROM sales_orders WHERE customer_id IS NOT NULL
    WINDOW statement AS (PARTITION BY customer_id ORDER BY order_date, row_id)
)
