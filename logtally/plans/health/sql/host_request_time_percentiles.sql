SELECT date, host, n AS request_count, list_avg(sorted) AS mean_ms,
    sorted[(50 * n + 99) // 100] AS p50_ms, sorted[(95 * n + 99) // 100] AS p95_ms,
    sorted[(99 * n + 99) // 100] AS p99_ms, sorted[n] AS max_ms
FROM (
    SELECT date, host, count(*) AS n, list(request_time ORDER BY request_time) AS sorted
    FROM traffic WHERE request_time >= 0 GROUP BY ALL
)
