WITH typed AS ({{typed_records}}),
usual AS (
    SELECT trait, value, count(*) / (SELECT count(*) FROM sales_orders) AS share
    FROM ({{line_traits described=sales_orders}}) GROUP BY trait, value
),
delivered AS (
    SELECT file_name, trait, value, (sum(count(*)) OVER (PARTITION BY file_name, trait))::BIGINT AS records,
        count(*) / records AS share
    FROM ({{line_traits described=typed}}) GROUP BY file_name, trait, value
),
compared AS (
    SELECT delivered.*, greatest(delivered.share - coalesce(usual.share, 0), 0) AS excess
    FROM delivered LEFT JOIN usual ON usual.trait = delivered.trait AND usual.value IS NOT DISTINCT FROM delivered.value
)
SELECT file_name, trait, records, sum(excess) AS distance,
    first(value ORDER BY excess DESC, value DESC NULLS LAST) AS most_excess
FROM compared GROUP BY ALL
