WITH states AS (
    SELECT customer_id, as_of, {{recency_segment}} AS recency, {{value_segment}} AS value
    FROM (
        SELECT customer_id, as_of, as_of - max(order_date) AS days, round(sum(sales), 2) AS spend
        FROM sales_orders JOIN customers USING (customer_id)
        JOIN (VALUES (DATE '2017-01-01'), (DATE '2018-01-01')) dates(as_of) ON order_date < as_of
        GROUP BY customer_id, as_of
    )
)
SELECT coalesce(earlier.recency, 'New') AS from_recency, coalesce(earlier.value, 'New') AS from_value,
    later.recency AS to_recency, later.value AS to_value, count(*) AS customer_count
FROM states later LEFT JOIN states earlier ON earlier.customer_id = later.customer_id AND earlier.as_of < later.as_of
WHERE later.as_of = DATE '2018-01-01' GROUP BY ALL
