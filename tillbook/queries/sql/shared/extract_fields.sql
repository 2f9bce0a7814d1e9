-- One row per record and field of the extract, with its value in canonical form and the rules it breaks.
WITH declared(column_name, kind, size, scale, required, allowed) AS (VALUES
    ('row_id', 'integer', 63, 0, true, NULL),
    ('order_id', 'text', 20, 0, true, NULL),
    ('order_date', 'date', 0, 0, true, NULL),
    ('ship_date', 'date', 0, 0, false, NULL),
    ('ship_mode', 'text', 20, 0, false, ['Same Day', 'First Class', 'Second Class', 'Standard Class']),
    ('customer_id', 'text', 20, 0, true, NULL),
    ('customer_name', 'text', 50, 0, true, NULL),
    ('segment', 'text', 20, 0, false, ['Consumer', 'Corporate', 'Home Office']),
    ('city', 'text', 50, 0, false, NULL),
    ('state', 'text', 50, 0, false, NULL),
    ('postal_code', 'text', 10, 0, false, NULL),
    ('region_name', 'text', 20, 0, true, NULL),
    ('product_id', 'text', 20, 0, true, NULL),
    ('category', 'text', 30, 0, false, ['Furniture', 'Technology', 'Office Supplies']),
    ('sub_category', 'text', 20, 0, false, NULL),
    ('product_name', 'text', 200, 0, true, NULL),
    ('sales', 'decimal', 10, 4, false, NULL),
    ('quantity', 'integer', 31, 0, false, NULL),
    ('discount', 'decimal', 4, 2, false, NULL),
    ('profit', 'decimal', 10, 4, false, NULL)
),
cells AS (
    SELECT *, nullif(trim(value, ' '), '') AS bare
    FROM order_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, file_name))))
    JOIN declared USING (column_name)
),
parts AS (
    SELECT *,
        regexp_full_match(bare, CASE kind
            WHEN 'integer' THEN '[+-]?[0-9]+'
            WHEN 'decimal' THEN '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'
            WHEN 'date' THEN '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}' END) AS readable,
        -- A number in units of its last stored place, rounded by the digit after that.
        if(bare LIKE '-%', -1, 1) * ((try_cast(
            '0' || split_part(ltrim(bare, '+-'), '.', 1) || rpad(split_part(bare, '.', 2), scale + 1, '0') AS HUGEINT
        ) + 5) // 10) AS units
    FROM cells
),
parsed AS (
    SELECT *, CASE
        WHEN bare IS NULL OR NOT readable THEN NULL
        WHEN kind = 'text' THEN value
        WHEN kind = 'date' AND bare NOT LIKE '%/0000' THEN try_strptime(bare, '%m/%d/%Y')::DATE::VARCHAR
        WHEN kind = 'integer' AND units >= -(1::HUGEINT << size) AND units < 1::HUGEINT << size THEN units::VARCHAR
        WHEN kind = 'decimal' AND length(abs(units)::VARCHAR) <= size THEN units::VARCHAR
        END AS canonical
    FROM parts
)
SELECT record_no, file_name, column_name, value, canonical,
    required AND bare IS NULL AS is_missing,
    coalesce(bare IS NOT NULL AND NOT list_contains(allowed, value), false) AS is_disallowed,
    CASE
        WHEN bare IS NULL THEN NULL
        WHEN kind = 'text' THEN if(length(rtrim(value, ' ')) > size, 'too_long', NULL)
        WHEN canonical IS NULL THEN if(readable AND kind <> 'date', 'overflow', 'unreadable')
    END AS type_fault
FROM parsed
