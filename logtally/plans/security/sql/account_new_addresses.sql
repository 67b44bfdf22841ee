WITH used AS (
    SELECT account, remote_ip, timestamp FROM archive
    WHERE account IS NOT NULL AND remote_ip IS NOT NULL AND timestamp IS NOT NULL
),
pairs AS (
    SELECT account, remote_ip, min(timestamp) AS first_seen, count(*) AS request_count
    FROM used
    WHERE account IN (SELECT account FROM used WHERE timestamp < '2024-02-19')
    GROUP BY account, remote_ip
    HAVING min(timestamp) >= '2024-02-19'
)
SELECT p.*, u.timestamp AS previous_at, u.remote_ip AS previous_ip
FROM pairs p JOIN used u ON u.account = p.account AND u.timestamp < p.first_seen
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.account, p.remote_ip ORDER BY u.timestamp DESC, u.remote_ip)
