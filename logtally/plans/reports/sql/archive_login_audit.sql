SELECT timestamp,
    nullif(COLUMNS(['remote_ip', 'host', 'path', 'params', 'method', 'protocol']), ''),
    status, request_time, bytes_sent, nullif(COLUMNS(['user_agent', 'email']), '')
FROM archive
WHERE host = 'finance.example.org' AND path = '/OA_HTML/AppsLogin'
  AND file_name IN (
      SELECT strftime(h, '%Y%m%d%H') || '.nginx.access.csv'
      FROM generate_series(
          TIMESTAMP '2024-01-22 00:00', TIMESTAMP '2024-02-26 23:00', INTERVAL 1 HOUR) hours(h))
