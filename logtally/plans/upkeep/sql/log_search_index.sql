WITH requests AS (
    SELECT file_name, remote_ip, host FROM archive
    WHERE file_name NOT IN (SELECT file_name FROM line_fields WHERE file_hour IS NOT NULL)
    UNION ALL SELECT file_name, remote_ip, host FROM recent
), entries AS (
    SELECT 'remote_ip' AS field, remote_ip AS value, file_name FROM requests
    UNION ALL SELECT 'host', host, file_name FROM requests
)
SELECT field, value, count(*) AS request_count, list_sort(list(DISTINCT file_name)) AS files
FROM entries WHERE value <> '' GROUP BY ALL
