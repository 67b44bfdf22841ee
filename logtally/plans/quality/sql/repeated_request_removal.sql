SELECT * EXCLUDE (file_name), min(file_name) AS first_file, count(*) AS copy_count,
    count(DISTINCT file_name) AS file_count
FROM access_records
GROUP BY ALL
