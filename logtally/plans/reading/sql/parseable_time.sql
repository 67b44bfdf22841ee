SELECT * EXCLUDE (file_name, account) FROM archive WHERE timestamp IS NOT NULL
