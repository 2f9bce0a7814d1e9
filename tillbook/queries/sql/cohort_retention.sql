WITH members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM sales_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    ((20000 * count(DISTINCT customer_id) + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct,
    sum(sales)::DECIMAL(19, 2) AS total_sales
FROM sales_orders JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
