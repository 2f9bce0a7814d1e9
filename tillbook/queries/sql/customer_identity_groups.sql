WITH RECURSIVE clues AS (
    SELECT DISTINCT customer_id, postal_code,
        translate(regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM ({{typed_records}}) WHERE customer_id IS NOT NULL
),
links AS (SELECT DISTINCT a.customer_id AS account, b.customer_id AS other FROM clues a JOIN clues b USING (name, postal_code)),
chains(customer_id, account) AS (
    SELECT DISTINCT customer_id, customer_id FROM clues
    UNION SELECT customer_id, other FROM chains JOIN links USING (account)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(account) AS group_id FROM chains GROUP BY ALL)
