WITH marked AS (
    SELECT *, coalesce(changed_at > lag(changed_at) OVER in_turn + INTERVAL 10 MINUTE, true) AS opens_session
    FROM (SELECT DISTINCT change_id, changed_by, changed_at, op, row_id FROM order_changes)
    WINDOW in_turn AS (PARTITION BY changed_by ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens_session) OVER (PARTITION BY changed_by ORDER BY changed_at, change_id) AS session_no
    FROM marked
)
SELECT changed_by, session_no, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS requests,
    count(DISTINCT row_id) AS lines_touched, count(*) FILTER (op = 'delete') AS deletes
FROM numbered GROUP BY ALL
