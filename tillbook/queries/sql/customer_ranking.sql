SELECT * EXCLUDE exact,
    rank() OVER (PARTITION BY region_name ORDER BY exact DESC NULLS FIRST) AS sales_rank_in_region,
    dense_rank() OVER (ORDER BY exact DESC NULLS FIRST) AS overall_rank
FROM (
    SELECT customer_name, segment, region_name, sum(sales) AS exact, {{money_totals}}
    FROM sales_orders JOIN customers USING (customer_id) JOIN regions USING (region_id) GROUP BY ALL
)
