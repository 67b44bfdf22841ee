SELECT account, host, count(*) AS request_count,
    count(*) FILTER (status IN (401, 403)) AS denied_count,
    count(DISTINCT timestamp::DATE) AS active_days, min(timestamp) AS first_seen,
    max(timestamp) AS last_seen, max(timestamp) < TIMESTAMP '2024-02-13' AS dormant
FROM archive
WHERE account IS NOT NULL AND contains(host, '.') AND timestamp IS NOT NULL
GROUP BY account, host
