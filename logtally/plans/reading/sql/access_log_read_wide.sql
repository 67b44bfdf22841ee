SELECT timestamp, remote_ip, host, path, params, method, protocol,
    TRY_CAST(l.status AS INT) AS status,
    TRY_CAST(l.request_time AS DOUBLE) AS request_time,
    TRY_CAST(l.bytes_sent AS BIGINT) AS bytes_sent,
    user_agent, email, reason IS NOT NULL AS recovered
FROM judged_lines l
WHERE file_hour IS NOT NULL
  AND coalesce(reason, '') NOT IN ('field_count', 'status')
  AND (l.request_time IS NULL OR regexp_full_match(l.request_time, '[+-]?\d+(\.\d+)?'))
  AND (l.bytes_sent IS NULL OR (
      regexp_full_match(l.bytes_sent, '[+-]?\d+') AND TRY_CAST(l.bytes_sent AS BIGINT) IS NOT NULL))
