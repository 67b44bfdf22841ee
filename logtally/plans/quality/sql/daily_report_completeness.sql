SELECT timestamp::DATE AS date, hours_after, count(*) AS request_count,
    count(*) FILTER (first_uploaded_at <= timestamp::DATE + INTERVAL (24 + hours_after) HOUR)
        AS arrived_count,
    arrived_count / request_count AS share
FROM (SELECT *, unnest([1, 5, 24, 96]) AS hours_after FROM recent WHERE timestamp IS NOT NULL)
LEFT JOIN (SELECT file_name, min(uploaded_at) AS first_uploaded_at FROM log_uploads GROUP BY 1)
    USING (file_name)
GROUP BY 1, 2
