WITH unseen AS (SELECT * FROM order_extract ANTI JOIN regions USING (region_name))
SELECT *, false AS is_new FROM regions
UNION ALL
SELECT region_id + (SELECT coalesce(max(region_id), 0) FROM regions), region_name, country, true
FROM ({{build_regions order_extract=unseen}})
