SELECT file_name, 'archive' AS origin, * EXCLUDE (file_name, account)
FROM archive
WHERE file_name NOT IN (SELECT file_name FROM line_fields WHERE file_hour IS NOT NULL)
UNION ALL
SELECT file_name, 'delivery', * EXCLUDE (line_id, file_name, file_hour)
FROM recent
