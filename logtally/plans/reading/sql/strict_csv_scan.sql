SELECT r.* EXCLUDE (line_id, file_hour) REPLACE (l.f[1] AS timestamp)
FROM recent r JOIN line_fields l ON l.line_id = r.line_id
