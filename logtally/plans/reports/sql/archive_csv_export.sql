SELECT left(file_name, 8) AS file_day, timestamp, nullif(remote_ip, '') AS remote_ip,
    nullif(host, '') AS host, nullif(path, '') AS path, nullif(params, '') AS params,
    nullif(method, '') AS method, nullif(protocol, '') AS protocol, status, request_time,
    bytes_sent, nullif(user_agent, '') AS user_agent, nullif(email, '') AS email
FROM archive
