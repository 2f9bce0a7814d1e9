SELECT * FROM ({{column_profile profiled=regions}})
UNION ALL SELECT * FROM ({{column_profile profiled=customers}})
UNION ALL SELECT * FROM ({{column_profile profiled=products}})
UNION ALL SELECT * FROM ({{column_profile profiled=sales_orders}})
UNION ALL SELECT * FROM ({{column_profile profiled=sales_audit_log}})
