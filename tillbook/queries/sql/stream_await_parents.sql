WITH customer_arrivals AS (
    SELECT customer_id, NULL::TIMESTAMP AS arrived_at FROM customers
    UNION ALL
    SELECT customer_id, min(received_at) FROM customer_changes ANTI JOIN customers USING (customer_id)
    WHERE op = 'insert' AND (region_id IS NULL OR region_id IN (SELECT region_id FROM regions)) AND {{customer_is_sound}}
    GROUP BY ALL
),
product_arrivals AS (
    SELECT product_id, NULL::TIMESTAMP AS arrived_at FROM products
    UNION ALL
    SELECT product_id, min(received_at) FROM product_changes ANTI JOIN products USING (product_id)
    WHERE op = 'insert' AND {{product_is_sound}}
    GROUP BY ALL
),
checked AS (
    SELECT DISTINCT ON (change_id) *, {{line_fault customers=customer_arrivals products=product_arrivals}} AS fault
    FROM order_changes WHERE op = 'insert'
),
judged AS (
    SELECT *, CASE
        WHEN is_invalid THEN 'invalid'
        WHEN row_id IN (SELECT row_id FROM sales_orders)
            OR row_number() OVER (PARTITION BY row_id, is_invalid ORDER BY received_at, change_id) > 1 THEN 'duplicate_key'
        WHEN fault IS NOT NULL THEN 'waiting'
        ELSE 'inserted'
    END AS outcome
    FROM (SELECT *, coalesce(fault NOT LIKE 'unknown%', false) AS is_invalid FROM checked)
)
SELECT change_id, row_id, outcome,
    if(outcome = 'inserted', greatest(received_at, customer.arrived_at, product.arrived_at), NULL) AS ready_at
FROM judged
LEFT JOIN customer_arrivals customer USING (customer_id) LEFT JOIN product_arrivals product USING (product_id)
