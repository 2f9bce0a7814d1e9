-- Where each frequent set of one more product occurs.
SELECT order_id, list_append(part.members, product_id) AS members, chance * share AS chance
FROM smaller part JOIN singles USING (order_id) WHERE product_id > part.members[-1]
QUALIFY count(*) OVER (PARTITION BY part.members, product_id) >= 5
