WITH RECURSIVE views AS (
    SELECT host, path, timestamp,
        lag(path) OVER visitor AS from_path, lag(timestamp) OVER visitor AS from_time
    FROM traffic
    WHERE method = 'GET' AND status = 200 AND NOT contains(path, '.')
    WINDOW visitor AS (PARTITION BY host, remote_ip, user_agent ORDER BY timestamp, path)
),
moves AS MATERIALIZED (
    SELECT host, from_path, path AS to_path, count(*) AS move_count,
        count(*) / sum(count(*)) OVER (PARTITION BY host, from_path) AS share
    FROM views
    WHERE path <> from_path AND timestamp <= from_time + INTERVAL 1800 SECOND
    GROUP BY host, from_path, path
),
pages AS MATERIALIZED (
    SELECT host, path, count(*) OVER (PARTITION BY host) AS n,
        NOT EXISTS (FROM moves m WHERE m.host = p.host AND m.from_path = p.path) AS dead_end
    FROM (SELECT DISTINCT host, path FROM views) p
),
scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM pages
    UNION ALL
    SELECT step + 1, host, path, n, dead_end, 0.15 / n + 0.85 * (
        coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER (PARTITION BY host) / n)
    FROM scores
    LEFT JOIN (
        SELECT m.host, m.to_path AS path, sum(s.score * m.share) AS received
        FROM scores s JOIN moves m ON m.host = s.host AND m.from_path = s.path
        GROUP BY ALL
    ) USING (host, path)
    WHERE step < 15
)
SELECT host, path, score FROM scores WHERE step = 15
