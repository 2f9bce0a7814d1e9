-- Each row of `described` once per trait, with the trait's value as text.
SELECT * FROM (
    SELECT * REPLACE (quantity::VARCHAR AS quantity, discount::VARCHAR AS discount),
        length(floor(abs(sales))::VARCHAR)::VARCHAR AS sales_digits, (ship_date - order_date)::VARCHAR AS shipping_days
    FROM described
) UNPIVOT INCLUDE NULLS (value FOR trait IN (ship_mode, quantity, discount, sales_digits, shipping_days))
