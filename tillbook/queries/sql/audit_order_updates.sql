SELECT * EXCLUDE change_id FROM ({{stream_audit_log}})
