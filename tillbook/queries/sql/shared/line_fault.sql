-- The first rule other than the unique key that an order line breaks.
CASE
    WHEN row_id IS NULL OR order_id IS NULL OR order_date IS NULL THEN 'missing_value'
    WHEN list_max([length(rtrim(text, ' ')) FOR text IN [order_id, ship_mode, customer_id, product_id]]) > 20 THEN 'too_long'
    WHEN ship_mode NOT IN ('Same Day', 'First Class', 'Second Class', 'Standard Class') THEN 'bad_ship_mode'
    WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
    WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
END
