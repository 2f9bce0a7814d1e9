SELECT *, NULL::BIGINT AS change_id FROM customers
UNION ALL
(SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment, city, state, postal_code, region_id, change_id
FROM customer_changes ANTI JOIN customers USING (customer_id)
WHERE op = 'insert' AND (region_id IS NULL OR region_id IN (SELECT region_id FROM regions)) AND {{customer_is_sound}}
ORDER BY change_id)
