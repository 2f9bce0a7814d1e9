WITH yearly AS (
    SELECT category, product_id, year(order_date)::INTEGER AS year, sum(sales)::DECIMAL(20, 4) AS sales,
        sum(quantity) AS units
    FROM sales_orders JOIN products USING (product_id) WHERE sales > 0 AND quantity > 0 GROUP BY ALL
),
paired AS (
    SELECT coalesce(now.category, old.category) AS category, coalesce(now.year, old.year + 1) AS year,
        now.sales, old.sales AS old_sales,
        sign(now.units - old.units) * 0.0001
            * ((abs(now.units - old.units) * (old.sales * 20000)::HUGEINT + old.units) // (2 * old.units)) AS volume
    FROM yearly now FULL JOIN yearly old ON old.product_id = now.product_id AND old.year + 1 = now.year
)
SELECT category, year, coalesce(sum(old_sales), 0)::DECIMAL(20, 4) AS previous_sales,
    sum(if(old_sales IS NULL, sales, 0))::DECIMAL(20, 4) AS new_products,
    sum(if(sales IS NULL, -old_sales, 0))::DECIMAL(20, 4) AS dropped_products,
    coalesce(sum(volume), 0)::DECIMAL(30, 4) AS volume_effect,
    coalesce(sum(sales - old_sales - volume), 0)::DECIMAL(30, 4) AS price_effect,
    coalesce(sum(sales), 0)::DECIMAL(20, 4) AS total_sales
FROM paired WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly) GROUP BY ALL
