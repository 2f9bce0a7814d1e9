-- The lines that regional reports cover.
SELECT line.*, region_name, category, sub_category
FROM sales_orders line JOIN customers USING (customer_id) JOIN regions USING (region_id) JOIN products USING (product_id)
