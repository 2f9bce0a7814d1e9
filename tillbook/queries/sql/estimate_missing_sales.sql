WITH priced AS (
    SELECT product_id, quantity * ((1 - discount) * 100)::BIGINT AS divisor,
        (((sales * 20000)::BIGINT + divisor) // (2 * divisor) * 0.01)::DECIMAL(19, 2) AS list_price
    FROM sales_orders WHERE sales > 0 AND quantity > 0 AND discount < 1
),
usual AS (
    SELECT product_id, list_price, count(*) AS lines_at_price FROM priced GROUP BY product_id, list_price
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, list_price) = 1
)
SELECT row_id, product_id, list_price, lines_at_price,
    try_cast(list_price * quantity * (1 - discount) AS DECIMAL(20, 4)) AS estimated_sales
FROM sales_orders LEFT JOIN usual USING (product_id) WHERE sales IS NULL
