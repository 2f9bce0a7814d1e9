SELECT *, false AS is_new FROM products
UNION ALL
SELECT *, true FROM ({{build_products}}) ANTI JOIN products USING (product_id)
