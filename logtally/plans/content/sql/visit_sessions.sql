WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER visitor + INTERVAL 1800 SECOND AS after_gap
    FROM traffic
    WINDOW visitor AS (PARTITION BY host, remote_ip, user_agent ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER visitor AS visit
    FROM marked
    WINDOW visitor AS (PARTITION BY host, remote_ip, user_agent ORDER BY timestamp)
)
SELECT host, remote_ip, user_agent, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    first(path ORDER BY timestamp, path NULLS FIRST) AS entry_path,
    last(path ORDER BY timestamp, path NULLS FIRST) AS exit_path,
    count(*) AS request_count, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total
FROM numbered
GROUP BY host, remote_ip, user_agent, visit
