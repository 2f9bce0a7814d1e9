SELECT account.* REPLACE (
    if(change_id IS NULL, account.city, latest.city) AS city, if(change_id IS NULL, account.state, latest.state) AS state)
FROM customers account
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM ({{address_updates}}) ORDER BY change_id DESC) latest USING (customer_id)
