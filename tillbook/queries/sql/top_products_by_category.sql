SELECT *, rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS FIRST) AS rank_in_category
FROM (
    SELECT category, sub_category, product_name, {{money_totals}}, sum(quantity)::BIGINT AS total_qty
    FROM sales_orders JOIN products USING (product_id) GROUP BY ALL
)
QUALIFY rank_in_category <= 3
