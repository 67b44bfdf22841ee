WITH gaps AS (
    SELECT host, remote_ip, user_agent, count(*) AS n,
        date_diff('second', lag(timestamp) OVER (
            PARTITION BY host, remote_ip, user_agent ORDER BY timestamp), timestamp) AS gap
    FROM traffic GROUP BY host, remote_ip, user_agent, timestamp
), callers AS (
    SELECT host, remote_ip, user_agent, sum(n)::BIGINT AS request_count, count(gap) AS gap_count,
        list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS gaps,
        sum(n) / sum(sum(n)) OVER (PARTITION BY host) AS host_share
    FROM gaps GROUP BY host, remote_ip, user_agent
)
SELECT host, remote_ip, user_agent, period_seconds, gap_count,
    len([g FOR g IN gaps IF 10 * abs(g - period_seconds) <= period_seconds]) AS regular_count,
    request_count, host_share
FROM (SELECT *, gaps[(gap_count + 1) // 2] AS period_seconds FROM callers)
WHERE period_seconds >= 5 AND gap_count >= 10 AND 5 * regular_count >= 4 * gap_count
