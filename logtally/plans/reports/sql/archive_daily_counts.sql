SELECT date, host, count(*) AS request_count FROM traffic GROUP BY ALL
