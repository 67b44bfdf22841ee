SELECT * EXCLUDE (file_name, account) FROM archive WHERE contains(host, '.')
