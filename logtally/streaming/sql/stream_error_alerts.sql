SELECT host, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(15 * back) AS window_start,
    count(*) AS request_count, count(*) FILTER (status BETWEEN 500 AND 599) AS error_count
FROM traffic, range(4) quarters(back)
GROUP BY 1, 2
HAVING error_count >= 5 AND 2 * error_count >= request_count
