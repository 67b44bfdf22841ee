WITH cells AS (
    SELECT left(file_name, 8) AS file_day,
        unnest(['remote_ip', 'host', 'path', 'params', 'method', 'protocol', 'status',
            'request_time', 'bytes_sent', 'user_agent', 'email']) AS column_name,
        unnest([remote_ip, host, path, params, method, protocol, status::VARCHAR,
            request_time::VARCHAR, bytes_sent::VARCHAR, user_agent, email]) AS value
    FROM access_records
), counts AS (
    SELECT *, dense_rank() OVER (ORDER BY file_day) AS day,
        n / sum(n) OVER (PARTITION BY file_day, column_name) AS share
    FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
), changes AS (
    SELECT day, column_name, sum(abs(now - earlier)) / 2 AS drift,
        count(value) FILTER (earlier = 0) AS new_count
    FROM (
        SELECT day, column_name, value, sum(now) AS now, sum(earlier) AS earlier
        FROM (SELECT day, column_name, value, share AS now, 0 AS earlier FROM counts
              UNION ALL SELECT day + 1, column_name, value, 0, share FROM counts)
        GROUP BY ALL)
    WHERE day > 1 GROUP BY ALL
)
SELECT file_day, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count, new_count, drift
FROM counts LEFT JOIN changes USING (day, column_name)
GROUP BY file_day, column_name, new_count, drift
