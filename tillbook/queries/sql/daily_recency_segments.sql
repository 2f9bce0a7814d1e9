-- Every customer is segmented afresh on every day.
WITH visits AS (SELECT DISTINCT customer_id, order_date FROM sales_orders SEMI JOIN customers USING (customer_id)),
calendar AS (
    SELECT unnest(generate_series(min(order_date), DATE '2018-01-01', INTERVAL 1 DAY))::DATE AS day FROM visits
),
silences AS (
    SELECT day, day - order_date AS days
    FROM (SELECT * FROM calendar, (SELECT DISTINCT customer_id FROM visits)) asked
    ASOF JOIN visits ON visits.customer_id = asked.customer_id AND day >= order_date
),
counted AS (
    SELECT band AS recency_segment, day, count(*) FILTER ({{recency_segment}} = band) AS customer_count
    FROM silences, (VALUES ('Active'), ('Warm'), ('Cooling'), ('Inactive')) AS bands(band) GROUP BY band, day
)
SELECT recency_segment, day,
    customer_count - lag(customer_count, 1, 0) OVER (PARTITION BY recency_segment ORDER BY day) AS net_change,
    customer_count
FROM counted
