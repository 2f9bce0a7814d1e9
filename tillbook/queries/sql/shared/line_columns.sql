row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit
