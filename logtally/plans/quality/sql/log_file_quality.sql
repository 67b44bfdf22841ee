SELECT file_name, file_hour IS NOT NULL AS hourly, count(*) AS line_count,
    count(*) FILTER (blank) AS blank_count,
    count(*) FILTER (NOT blank AND reason IS NOT NULL) AS malformed_count,
    count(*) FILTER (reason IS NULL) AS request_count,
    count(*) FILTER (reason IS NULL AND timestamp IS NULL) AS unreadable_time_count,
    CASE WHEN file_hour IS NOT NULL
         THEN count(*) FILTER (reason IS NULL AND timestamp < file_hour) END AS late_count,
    CASE WHEN file_hour IS NOT NULL
         THEN count(*) FILTER (reason IS NULL AND timestamp >= file_hour + INTERVAL 1 HOUR)
    END AS early_count
FROM judged_lines
GROUP BY file_name, file_hour
