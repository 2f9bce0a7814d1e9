WITH counted AS (
    SELECT region_name, order_date AS day, count(DISTINCT order_id) AS orders
    FROM sales_orders JOIN customers USING (customer_id) JOIN regions USING (region_id) GROUP BY ALL
),
busy AS (FROM counted UNION ALL SELECT NULL, day, sum(orders) FROM counted GROUP BY day),
silences AS (
    SELECT region_name, day AS last_order,
        lead(day, 1, (SELECT max(day) + 1 FROM counted)) OVER (PARTITION BY region_name ORDER BY day) AS next_order,
        sum(orders) OVER (PARTITION BY region_name ORDER BY day RANGE INTERVAL 55 DAYS PRECEDING)
            / least(day - min(day) OVER (PARTITION BY region_name) + 1, 56) AS daily_mean
    FROM busy
),
outages AS (FROM silences WHERE (next_order - last_order - 1) * daily_mean >= 16),
calendar AS (
    SELECT region_name, min(day) AS first_day,
        unnest(generate_series(min(day), (SELECT max(day) FROM counted), INTERVAL 1 DAY))::DATE AS day
    FROM counted GROUP BY region_name
),
days AS (
    SELECT region_name, first_day, day, coalesce(orders, 0) AS orders, EXISTS (
        FROM outages
        WHERE coalesce(outages.region_name, calendar.region_name) = calendar.region_name
            AND calendar.day > last_order AND calendar.day < next_order
    ) AS is_outage
    FROM calendar LEFT JOIN counted USING (region_name, day)
),
compared AS (
    SELECT days.*, list_avg(max_by(earlier.orders, earlier.day, 8)) AS expected_orders
    FROM days LEFT JOIN (FROM days WHERE NOT is_outage) earlier
        ON earlier.region_name = days.region_name AND dayofweek(earlier.day) = dayofweek(days.day) AND earlier.day < days.day
    WHERE days.day >= days.first_day + 56 GROUP BY ALL
)
SELECT region_name, day, orders, expected_orders, CASE
    WHEN is_outage THEN 'outage'
    WHEN orders - expected_orders >= 4 * sqrt(greatest(expected_orders, 1)) THEN 'spike'
    WHEN expected_orders - orders >= 4 * sqrt(greatest(expected_orders, 1)) THEN 'slump'
    ELSE 'usual'
    END AS finding
FROM compared
