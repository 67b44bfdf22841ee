SELECT date, hour, host, count(*) AS count
FROM recent_traffic
WHERE file_hour BETWEEN '2024-02-26 18:00' AND '2024-03-10 17:00'
GROUP BY ALL
