SELECT run_id, count(DISTINCT file_name) AS file_count, count(file_name) AS request_count,
    count(DISTINCT file_name) FILTER (late) AS late_file_count,
    count(file_name) FILTER (late) AS late_request_count
FROM (
    SELECT run_id, file_name, NOT EXISTS (
        FROM log_uploads u WHERE u.file_name = recent.file_name AND uploaded_at <= submitted_at
    ) AS late
    FROM runs LEFT JOIN recent ON file_hour BETWEEN lo AND hi
    WHERE problem IS NULL
)
GROUP BY run_id
