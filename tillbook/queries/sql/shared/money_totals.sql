sum(sales)::DECIMAL(19, 2) AS total_sales, sum(profit)::DECIMAL(19, 2) AS total_profit
