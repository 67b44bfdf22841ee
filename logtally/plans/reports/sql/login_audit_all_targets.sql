SELECT t.audit_name, r.* EXCLUDE (line_id, file_name, file_hour)
FROM audit_targets t JOIN recent r ON r.host = t.host AND r.path = t.path
