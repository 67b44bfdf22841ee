WITH hours AS (
    SELECT h, strftime(h, '%Y%m%d%H') || '.nginx.access.csv' AS name
    FROM generate_series(TIMESTAMP '2024-01-22', TIMESTAMP '2024-03-10 23:00', INTERVAL 1 HOUR) s(h)
),
uncovered AS (
    SELECT *, h - to_hours(row_number() OVER (ORDER BY h)) AS stretch,
        name IN (SELECT file_name FROM log_uploads) AS uploaded
    FROM hours
    WHERE name NOT IN (
        SELECT file_name FROM access_records UNION SELECT file_name FROM access_lines)
)
SELECT left(min(name), 10) AS first_hour, left(max(name), 10) AS last_hour,
    count(*) AS hour_count, count(*) FILTER (uploaded) AS empty_file_count
FROM uncovered
GROUP BY stretch
