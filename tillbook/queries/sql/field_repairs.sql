WITH cells AS (
    SELECT record_no, file_name, column_name, value,
        if(regexp_full_match(value, '\([0-9][0-9,.]*\)'), '-' || value[2:-2], value) AS signed
    FROM ({{extract_fields}}) WHERE is_disallowed OR type_fault = 'unreadable'
)
SELECT record_no, file_name, column_name, value,
    CASE
        WHEN column_name = 'row_id' AND regexp_full_match(value, '#[0-9]+') THEN value[2:]
        WHEN column_name LIKE '%date' AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN concat_ws('/', value[6:7], value[9:10], value[1:4])
        WHEN column_name = 'discount' AND regexp_full_match(value, '[0-9]{1,2}%')
            THEN printf('0.%02d', value[:-2]::INTEGER)
        WHEN column_name IN ('sales', 'profit')
            THEN if(regexp_full_match(signed, '-?[0-9]{1,3}(,[0-9]{3})+\.[0-9]+'), replace(signed, ',', ''), signed)
        ELSE [spelling FOR spelling IN CASE column_name
            WHEN 'segment' THEN ['Consumer', 'Corporate', 'Home Office']
            WHEN 'category' THEN ['Furniture', 'Technology', 'Office Supplies']
            WHEN 'ship_mode' THEN ['Same Day', 'First Class', 'Second Class', 'Standard Class']
            END IF lower(spelling) = lower(trim(value, ' '))][1]
    END AS repaired_value
FROM cells WHERE repaired_value <> value
