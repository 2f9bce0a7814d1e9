-- The update requests on customers whose city and state fit, each once.
SELECT DISTINCT change_id, changed_at, customer_id, city, state FROM customer_changes
WHERE op = 'update' AND (length(rtrim(city, ' ')) > 50 OR length(rtrim(state, ' ')) > 50) IS NOT true
