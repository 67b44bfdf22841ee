SELECT remote_ip, count(*) AS request_count, max(rate) AS peak_count,
    first(timestamp ORDER BY rate DESC, timestamp) AS peak_at,
    count(*) FILTER (rate > 30) AS over_limit_count
FROM (
    SELECT remote_ip, timestamp, count(*) OVER (
        PARTITION BY remote_ip ORDER BY timestamp RANGE INTERVAL 59 SECOND PRECEDING) AS rate
    FROM archive WHERE remote_ip IS NOT NULL AND timestamp IS NOT NULL
)
GROUP BY remote_ip
