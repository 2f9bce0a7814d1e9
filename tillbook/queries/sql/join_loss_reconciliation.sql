SELECT year(order_date)::INTEGER AS year,
    CASE
        WHEN customers.customer_id IS NULL THEN 'no_customer'
        WHEN regions.region_id IS NULL THEN 'no_region'
        WHEN products.product_id IS NULL THEN 'no_product'
        ELSE 'reported'
    END AS status,
    count(*) AS line_count, sum(sales)::DECIMAL(20, 4) AS total_sales, sum(profit)::DECIMAL(20, 4) AS total_profit
FROM sales_orders
LEFT JOIN customers USING (customer_id) LEFT JOIN regions USING (region_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
