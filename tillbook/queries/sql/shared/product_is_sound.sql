-- Whether a product row keeps the rules that need no other row.
product_id IS NOT NULL AND product_name IS NOT NULL
AND length(rtrim(product_id, ' ')) <= 20 AND length(rtrim(product_name, ' ')) <= 200
AND (category IN ('Furniture', 'Technology', 'Office Supplies') AND length(rtrim(sub_category, ' ')) <= 20) IS NOT false
