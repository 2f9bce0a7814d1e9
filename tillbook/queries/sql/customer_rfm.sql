SELECT *, {{recency_segment days=recency_days}} AS recency_segment, {{value_segment spend=monetary}} AS value_segment
FROM (
    SELECT customer_id, customer_name, segment, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency,
        sum(sales)::DECIMAL(19, 2) AS monetary, (DATE '2018-01-01' - max(order_date))::INTEGER AS recency_days
    FROM sales_orders JOIN customers USING (customer_id) GROUP BY ALL
)
