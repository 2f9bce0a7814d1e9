WITH items AS (SELECT DISTINCT order_id, product_id FROM sales_orders WHERE product_id IS NOT NULL),
singles AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / (SELECT count(DISTINCT order_id) FROM items) AS share FROM items
),
ones AS (SELECT order_id, [product_id] AS members, share AS chance FROM singles),
twos AS ({{grown_bundles smaller=ones}}),
threes AS ({{grown_bundles smaller=twos}}),
fours AS ({{grown_bundles smaller=threes}})
SELECT array_to_string(members, '+') AS bundle, len(members)::INTEGER AS product_count, count(*) AS order_count,
    count(*) / (SELECT count(DISTINCT order_id) FROM items) / any_value(chance) AS lift
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY members
