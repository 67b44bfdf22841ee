SELECT file_name, file_hour::DATE AS log_date, count(*) AS row_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM recent
GROUP BY ALL
