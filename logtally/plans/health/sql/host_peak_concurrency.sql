WITH used AS (
    SELECT * FROM archive WHERE contains(host, '.') AND request_time > 0 AND timestamp IS NOT NULL
),
changes AS (
    SELECT host, timestamp - to_milliseconds(request_time) AS instant, 1 AS change FROM used
    UNION ALL SELECT host, timestamp, -1 FROM used
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY host ORDER BY instant) AS level FROM changes)
SELECT host, count(*) // 2 AS request_count, max(level)::BIGINT AS peak_count,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels
GROUP BY host
