SELECT * EXCLUDE (file_name, account) FROM archive
