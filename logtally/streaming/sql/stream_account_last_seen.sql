SELECT account, count(*) OVER own AS request_count, min(timestamp) OVER own AS first_seen,
    timestamp AS last_seen, remote_ip AS last_ip, host AS last_host
FROM archive
WHERE account IS NOT NULL AND timestamp IS NOT NULL
WINDOW own AS (PARTITION BY account)
QUALIFY 1 = row_number() OVER (
    PARTITION BY account ORDER BY timestamp DESC, remote_ip DESC NULLS LAST, host DESC NULLS LAST)
