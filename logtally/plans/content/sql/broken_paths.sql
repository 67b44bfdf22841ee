SELECT host, path, last_ok_at, min(timestamp) AS first_missing_at, count(*) AS missing_count,
    count(DISTINCT remote_ip) AS address_count
FROM (
    SELECT *, max(timestamp) FILTER (status = 200) OVER (PARTITION BY host, path) AS last_ok_at
    FROM traffic WHERE method = 'GET' AND path IS NOT NULL
)
WHERE status = 404 AND timestamp > last_ok_at
GROUP BY host, path, last_ok_at
HAVING count(*) >= 2
