WITH seen AS (
    SELECT *, min(date) OVER (PARTITION BY host, remote_ip) AS first_date
    FROM (SELECT DISTINCT date, host, remote_ip FROM traffic)
)
SELECT d.date, d.host,
    count(*) FILTER (s.date = d.date) AS visitor_count,
    count(*) FILTER (s.first_date = d.date) AS new_visitor_count,
    count(DISTINCT s.remote_ip) AS visitor_count_7d
FROM (SELECT DISTINCT date, host FROM seen) d
JOIN seen s ON s.host = d.host AND s.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL
