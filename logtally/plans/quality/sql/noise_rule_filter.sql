SELECT * EXCLUDE (file_name, account)
FROM archive
WHERE NOT EXISTS (FROM noise_rules WHERE match_field = 'remote_ip' AND match_value = remote_ip)
  AND NOT EXISTS (FROM noise_rules WHERE match_field = 'user_agent' AND match_value = user_agent)
