SELECT row_id,
    min(row_id) OVER (
        PARTITION BY order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit
    ) AS original_row_id,
    order_id, sales
FROM sales_orders QUALIFY row_id > original_row_id
