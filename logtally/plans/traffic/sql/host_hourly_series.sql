WITH used AS (SELECT * FROM traffic WHERE date BETWEEN '2024-01-22' AND '2024-02-26'),
counts AS (
    SELECT host, date_trunc('hour', timestamp) AS hour_start, count(*) AS n FROM used GROUP BY ALL
),
grid AS (
    FROM (SELECT host FROM used GROUP BY host HAVING count(DISTINCT date) >= 7),
        generate_series(TIMESTAMP '2024-01-22', TIMESTAMP '2024-02-26 23:00', INTERVAL 1 HOUR)
            hours(hour_start)
)
SELECT host, hour_start, coalesce(n, 0) AS request_count,
    sum(coalesce(n, 0)) OVER (PARTITION BY host ORDER BY hour_start ROWS 23 PRECEDING)::BIGINT
        AS count_24h,
    strftime(hour_start, '%Y%m%d%H.nginx.access.csv') IN (SELECT file_name FROM access_records)
        AS file_present
FROM grid LEFT JOIN counts USING (host, hour_start)
