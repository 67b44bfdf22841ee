SELECT date, host, count(*) AS request_count,
    count(*) FILTER (status BETWEEN 200 AND 299) AS ok_count,
    count(*) FILTER (status BETWEEN 300 AND 399) AS redirect_count,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_error_count,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_error_count,
    count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 599) AS other_count,
    count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_rate,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total
FROM traffic
GROUP BY date, host
