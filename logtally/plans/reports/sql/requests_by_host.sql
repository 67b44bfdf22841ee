SELECT * EXCLUDE (line_id, file_name, file_hour)
FROM recent_real
WHERE file_hour BETWEEN '2024-02-26 06:00' AND '2024-03-10 17:00' AND host = 'reports.example.org'
