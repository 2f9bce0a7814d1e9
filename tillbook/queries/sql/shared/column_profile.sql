-- The profile of each column of the table `profiled`.
WITH counted AS (
    SELECT column_name, value, count(*) AS occurrences
    FROM (SELECT COLUMNS(*)::VARCHAR FROM profiled) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT 'profiled' AS table_name, column_name, sum(occurrences)::BIGINT AS row_count,
    sum(if(value IS NULL, occurrences, 0))::BIGINT AS null_count, count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY occurrences DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(occurrences) FILTER (value IS NOT NULL) AS top_count
FROM counted GROUP BY column_name
