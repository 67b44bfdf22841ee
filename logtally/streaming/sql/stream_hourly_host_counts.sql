SELECT date, hour, host, count(*) AS count FROM recent_traffic GROUP BY ALL
