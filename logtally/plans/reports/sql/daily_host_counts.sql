SELECT date, host, count(*) AS request_count
FROM recent_traffic
WHERE file_hour BETWEEN '2024-02-27 00:00' AND '2024-03-09 23:00'
GROUP BY ALL
