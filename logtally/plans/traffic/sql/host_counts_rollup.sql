WITH periods AS (
    SELECT 'hour' AS grain, strftime(timestamp, '%Y-%m-%d %H') AS period, host FROM traffic
    UNION ALL SELECT 'day', strftime(timestamp, '%Y-%m-%d'), host FROM traffic
    UNION ALL SELECT 'month', strftime(timestamp, '%Y-%m'), host FROM traffic
    UNION ALL SELECT 'all', 'all', host FROM traffic
)
SELECT grain, period, host, count(*) AS request_count FROM periods GROUP BY ALL
UNION ALL
SELECT grain, period, '*', count(*) FROM periods GROUP BY grain, period
