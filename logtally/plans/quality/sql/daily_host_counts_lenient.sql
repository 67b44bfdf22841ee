SELECT timestamp::DATE AS date, host, count(*) AS request_count, count(reason) AS malformed_count
FROM judged_lines
WHERE file_hour BETWEEN '2024-02-27 00:00' AND '2024-03-09 23:00'
  AND remote_ip <> '10.6.20.97' AND user_agent <> 'monitor-bot/1.0'
  AND contains(host, '.') AND timestamp IS NOT NULL
GROUP BY ALL
