SELECT strftime(day, '%Y%m%d00') AS start_hour, strftime(day, '%Y%m%d23') AS end_hour,
    count(line_id) AS row_count, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM generate_series(TIMESTAMP '2024-02-26', TIMESTAMP '2024-03-10', INTERVAL 1 DAY) days(day)
LEFT JOIN recent
    ON file_hour::DATE = day AND host = 'finance.example.org' AND path = '/OA_HTML/AppsLogin'
GROUP BY day
