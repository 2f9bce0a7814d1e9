SELECT unnest([1, 2]) AS call_no, * FROM ({{sales_report}})
UNION ALL
SELECT 3, * FROM ({{sales_report 2016=2017}})
