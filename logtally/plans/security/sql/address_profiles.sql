SELECT remote_ip, count(*) AS request_count, min(timestamp) AS first_seen,
    max(timestamp) AS last_seen, count(DISTINCT timestamp::DATE) AS active_days,
    count(DISTINCT host) AS host_count, count(DISTINCT path) AS path_count,
    count(DISTINCT user_agent) AS agent_count,
    count(*) FILTER (status BETWEEN 400 AND 599) / count(*) AS error_share,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total,
    first(host ORDER BY to_host DESC, host) FILTER (host IS NOT NULL) AS top_host
FROM (
    SELECT *, count(*) OVER (PARTITION BY remote_ip, host) AS to_host
    FROM archive WHERE remote_ip IS NOT NULL AND timestamp IS NOT NULL
)
GROUP BY remote_ip
