SELECT left(file_name, 8) AS file_day,
    CASE WHEN remote_ip IS NULL THEN 'null_ip'
         WHEN remote_ip = '10.6.20.97' THEN 'scanner'
         WHEN user_agent IS NULL THEN 'null_agent'
         WHEN user_agent = 'monitor-bot/1.0' THEN 'monitor'
         WHEN host IS NULL THEN 'null_host'
         WHEN NOT contains(host, '.') THEN 'junk_host'
         WHEN timestamp IS NULL THEN 'unreadable_time'
         ELSE 'counted'
    END AS outcome,
    count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY left(file_name, 8)) AS share
FROM archive
GROUP BY 1, 2
