-- Each customer's lines of a product are replayed one by one, with the balance and the list of open purchases.
WITH RECURSIVE events AS (
    SELECT row_id, customer_id, product_id, order_date, sales, {'refund': -sales, 'id': row_id, 'day': order_date} AS own,
        row_number() OVER (PARTITION BY customer_id, product_id ORDER BY order_date, sales < 0, row_id) AS turn
    FROM sales_orders SEMI JOIN (FROM sales_orders WHERE sales < 0) returned USING (customer_id, product_id)
    WHERE sales <> 0
),
states AS (
    SELECT customer_id, product_id, turn, 0::DECIMAL(30, 4) AS balance, [own][1:0] AS bought, [own][1:0] AS unused
    FROM events WHERE turn = 1
    UNION ALL
    SELECT customer_id, product_id, turn + 1, greatest(balance + sales, 0),
        if(sales > 0, list_append(bought, own), bought),
        if(sales > 0, list_append(unused, own), list_filter(unused, lambda p: p.id IS DISTINCT FROM used))
    FROM (
        SELECT *, list_filter(unused, lambda p: p.refund = sales)[1].id AS used
        FROM states JOIN events USING (customer_id, product_id, turn)
    )
),
traced AS (
    SELECT row_id, balance, coalesce(
        list_filter(unused, lambda p: p.refund = sales)[1],
        if(bought[-1].refund <= sales, bought[-1], list_sort(bought)[1])
    ) AS purchase
    FROM states JOIN events USING (customer_id, product_id, turn)
)
SELECT row_id, customer_id, product_id, order_date, sales, purchase.id AS purchase_row_id,
    (order_date - purchase.day)::INTEGER AS days_kept,
    CASE WHEN purchase IS NULL THEN 'no_purchase' WHEN -sales > balance THEN 'exceeds_purchase' ELSE 'matched' END AS finding
FROM sales_orders LEFT JOIN traced USING (row_id)
WHERE sales < 0
