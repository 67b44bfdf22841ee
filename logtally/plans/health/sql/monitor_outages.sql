WITH probes AS (
    SELECT host, timestamp, count(*) FILTER (status BETWEEN 500 AND 599) AS failed
    FROM archive
    WHERE user_agent = 'monitor-bot/1.0'
      AND host IS NOT NULL AND status IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (failed = 0) OVER own AS run, lead(timestamp) OVER own AS next_at
    FROM probes
    WINDOW own AS (PARTITION BY host ORDER BY timestamp)
)
SELECT host, min(timestamp) AS started_at, max(timestamp) AS last_failed_at,
    last(next_at ORDER BY timestamp) AS recovered_at, sum(failed)::BIGINT AS failed_count
FROM numbered
WHERE failed > 0
GROUP BY host, run
