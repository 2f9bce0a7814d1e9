-- Whether a customer row keeps the rules that need no other row.
customer_id IS NOT NULL AND customer_name IS NOT NULL
AND length(rtrim(customer_id, ' ')) <= 20 AND length(rtrim(customer_name, ' ')) <= 50
AND (segment IN ('Consumer', 'Corporate', 'Home Office') AND length(rtrim(city, ' ')) <= 50
    AND length(rtrim(state, ' ')) <= 50 AND length(rtrim(postal_code, ' ')) <= 10) IS NOT false
