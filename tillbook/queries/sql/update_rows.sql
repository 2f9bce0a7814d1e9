SELECT * REPLACE (if(ship_date < order_date, NULL, ship_date) AS ship_date) FROM sales_orders
