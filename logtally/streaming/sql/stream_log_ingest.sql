SELECT * EXCLUDE (file_hour) FROM recent
