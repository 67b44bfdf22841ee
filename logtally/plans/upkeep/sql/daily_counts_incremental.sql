SELECT date, host, count(*) AS request_count, count(DISTINCT file_name) AS file_count,
    max(arrived_at) AS complete_at
FROM recent_traffic
JOIN (SELECT file_name, min(uploaded_at) AS arrived_at FROM log_uploads GROUP BY ALL)
    USING (file_name)
GROUP BY ALL
