SELECT date, host, remote_ip,
    row_number() OVER (PARTITION BY date, host ORDER BY count(*) DESC, remote_ip)::INT AS rank,
    count(*) AS request_count, count(*) / sum(count(*)) OVER (PARTITION BY date, host) AS share
FROM traffic
GROUP BY date, host, remote_ip
QUALIFY rank <= 3
