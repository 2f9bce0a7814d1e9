WITH waits AS (
    SELECT segment, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date,
        (coalesce(next_date, DATE '2018-01-01') - order_date)::INTEGER AS days
    FROM (SELECT DISTINCT customer_id, order_date FROM sales_orders WHERE order_date <= DATE '2018-01-01')
    JOIN customers USING (customer_id)
),
steps AS (
    SELECT segment, days, count(*) AS ordered_again,
        (SELECT count(*) FROM waits other WHERE other.segment IS NOT DISTINCT FROM waits.segment
            AND other.days >= waits.days) AS still_waiting
    FROM waits WHERE next_date IS NOT NULL GROUP BY segment, days
)
SELECT segment, days, still_waiting, ordered_again,
    1 - product(1 - ordered_again / still_waiting) OVER (PARTITION BY segment ORDER BY days) AS share_returned
FROM steps
