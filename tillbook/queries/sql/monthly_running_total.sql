SELECT month, exact::DECIMAL(19, 2) AS monthly_sales, (sum(exact) OVER (ORDER BY month))::DECIMAL(19, 2) AS running_total
FROM (SELECT date_trunc('month', order_date)::DATE AS month, sum(sales) AS exact FROM sales_orders GROUP BY ALL)
