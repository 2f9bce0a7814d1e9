WITH upserted AS ({{upsert_order_snapshot}}),
stale AS ({{kpi_dashboard}}),
fresh AS ({{kpi_dashboard sales_orders=upserted}})
SELECT *, true AS changed FROM (SELECT * FROM fresh EXCEPT SELECT * FROM stale)
UNION ALL
SELECT *, false FROM (SELECT * FROM fresh INTERSECT SELECT * FROM stale)
