SELECT date_trunc('hour', changed_at) AS hour_start, changed_by, count(*) AS requests,
    count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_requests
FROM (SELECT DISTINCT * FROM order_changes) GROUP BY ALL
