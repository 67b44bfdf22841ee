SELECT remote_ip, time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start,
    count(*) AS failure_count, list(timestamp ORDER BY timestamp)[5] AS alert_at
FROM recent
WHERE host = 'finance.example.org' AND path = '/OA_HTML/AppsLogin' AND method = 'POST'
  AND status IN (401, 403) AND remote_ip IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 5
