SELECT order_id, sales, profit, discount, {{profit_category}} AS profit_category FROM sales_orders
