SELECT * EXCLUDE (line_id, file_name, file_hour)
FROM recent
WHERE file_hour BETWEEN '2024-02-26 00:00' AND '2024-03-10 23:00'
