SELECT left(file_name, 8) AS file_day, timestamp, host, path, method, protocol, status,
    request_time, bytes_sent, user_agent
FROM archive
