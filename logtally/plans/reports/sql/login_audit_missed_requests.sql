WITH logins AS (
    SELECT *, timestamp::DATE + INTERVAL 29 HOUR AS run_at
    FROM recent
    WHERE host = 'finance.example.org' AND path = '/OA_HTML/AppsLogin' AND timestamp IS NOT NULL
),
judged AS (
    SELECT file_name, timestamp, remote_ip, email,
        CASE WHEN file_hour::DATE <> timestamp::DATE THEN 'other_day_file'
             WHEN NOT EXISTS (
                 FROM log_uploads u WHERE u.file_name = l.file_name AND u.uploaded_at <= l.run_at
             ) THEN 'late_upload'
        END AS reason,
        (SELECT min(uploaded_at) FROM log_uploads u WHERE u.file_name = l.file_name)
            AS first_uploaded_at
    FROM logins l
)
SELECT * FROM judged WHERE reason IS NOT NULL
