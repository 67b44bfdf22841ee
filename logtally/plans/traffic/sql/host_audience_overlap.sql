WITH audience AS (
    SELECT host, remote_ip, count(*) OVER (PARTITION BY host) AS size
    FROM (SELECT DISTINCT host, remote_ip FROM traffic)
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.remote_ip = b.remote_ip AND a.host < b.host
GROUP BY a.host, b.host, a.size, b.size
HAVING count(*) >= 3
