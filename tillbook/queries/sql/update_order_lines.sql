WITH latest AS (
    SELECT row_id,
        arg_max([sales], change_id) FILTER (list_contains(set_columns, 'sales')) AS set_sales,
        arg_max([quantity], change_id) FILTER (list_contains(set_columns, 'quantity')) AS set_quantity,
        arg_max([discount], change_id) FILTER (list_contains(set_columns, 'discount')) AS set_discount,
        arg_max([profit], change_id) FILTER (list_contains(set_columns, 'profit')) AS set_profit
    FROM order_changes WHERE op = 'update' GROUP BY row_id
)
SELECT line.* REPLACE (
    coalesce(set_sales, [sales])[1] AS sales, coalesce(set_quantity, [quantity])[1] AS quantity,
    coalesce(set_discount, [discount])[1] AS discount, coalesce(set_profit, [profit])[1] AS profit)
FROM sales_orders line LEFT JOIN latest USING (row_id)
