WITH addresses AS (
    SELECT NULL AS change_id, NULL AS changed_at, customer_id, city, state FROM customers
    UNION ALL SELECT * FROM ({{address_updates}}) SEMI JOIN customers USING (customer_id)
),
versions AS (
    SELECT * FROM addresses
    QUALIFY [city, state] IS DISTINCT FROM lag([city, state]) OVER (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_turn)::INTEGER AS version, city, state, changed_at AS valid_from,
    lead(changed_at) OVER in_turn AS valid_to, lead(change_id) OVER in_turn IS NULL AS is_current
FROM versions WINDOW in_turn AS (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)
