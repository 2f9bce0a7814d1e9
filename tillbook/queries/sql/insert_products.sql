SELECT *, NULL::BIGINT AS change_id FROM products
UNION ALL
(SELECT DISTINCT ON (product_id) product_id, product_name, category, sub_category, change_id
FROM product_changes ANTI JOIN products USING (product_id)
WHERE op = 'insert' AND {{product_is_sound}}
ORDER BY change_id)
