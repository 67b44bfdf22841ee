WITH views AS (
    SELECT host, path, timestamp,
        lag(path) OVER visitor AS from_path, lag(timestamp) OVER visitor AS from_time
    FROM traffic
    WHERE method = 'GET' AND status = 200 AND NOT contains(path, '.')
    WINDOW visitor AS (PARTITION BY host, remote_ip, user_agent ORDER BY timestamp, path)
)
SELECT host, from_path, path AS to_path, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY host, from_path) AS share
FROM views
WHERE path <> from_path AND timestamp <= from_time + INTERVAL 1800 SECOND
GROUP BY host, from_path, path
