SELECT * EXCLUDE (file_name, account)
FROM archive
WHERE remote_ip <> '10.6.20.97' AND user_agent <> 'monitor-bot/1.0'
