WITH
-- The archive with wall-clock times, and its signed-in users.
archive AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(left(timestamp, 19),
                '\s*\d{4}(-\d\d?(-\d\d?([T ]\d\d?(:\d\d?(:\d\d?)?)?)?)?)?\s*')
              AND NOT starts_with(trim(timestamp), '0000')
        THEN try_strptime(replace(left(timestamp, 19), 'T', ' '),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H', '%Y-%m-%d', '%Y-%m', '%Y'])
        END AS timestamp),
        nullif(lower(trim(email, ' ')), '') AS account
    FROM access_records
),
-- The archived requests that traffic figures count.
traffic AS (
    SELECT *, timestamp::DATE AS date, hour(timestamp)::INT AS hour
    FROM archive
    WHERE remote_ip <> '10.6.20.97' AND user_agent <> 'monitor-bot/1.0'
      AND contains(host, '.') AND timestamp IS NOT NULL
),
-- Every raw line with its CSV fields, and its file's hour if that is an hourly file.
line_fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(file_name, '\d{10}\.nginx\.access\.csv')
              AND NOT starts_with(file_name, '0000')
        THEN try_strptime(left(file_name, 10), '%Y%m%d%H') END AS file_hour,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda token: nullif(
                CASE WHEN starts_with(token, '"')
                THEN replace(regexp_extract(token, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE token END, '')
        ) AS f
    FROM access_lines
),
-- The same with named fields, numbers still as text, and the reason why a line is malformed.
judged_lines AS (
    SELECT line_id, file_name, file_hour, line_text, len(f) AS field_count,
        trim(line_text, ' ') = '' AS blank,
        CASE WHEN regexp_full_match(left(f[1], 19),
                '\s*\d{4}(-\d\d?(-\d\d?([T ]\d\d?(:\d\d?(:\d\d?)?)?)?)?)?\s*')
              AND NOT starts_with(trim(f[1]), '0000')
        THEN try_strptime(replace(left(f[1], 19), 'T', ' '),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H', '%Y-%m-%d', '%Y-%m', '%Y'])
        END AS timestamp,
        f[2] AS remote_ip, f[3] AS host, f[4] AS path, f[5] AS params, f[6] AS method,
        f[7] AS protocol, f[8] AS status, f[9] AS request_time, f[10] AS bytes_sent,
        f[11] AS user_agent, f[12] AS email,
        CASE WHEN len(f) <> 12 THEN 'field_count'
        ELSE ['status', 'request_time', 'bytes_sent'][list_position(list_transform(
            f[8:10],
            lambda n: n IS NULL
                OR (regexp_full_match(n, '[+-]?\d+') AND TRY_CAST(n AS INT) IS NOT NULL)
        ), false)]
        END AS reason
    FROM line_fields
),
-- The well-formed lines of the hourly files.
recent AS (
    SELECT line_id, file_name, file_hour, timestamp, remote_ip, host, path, params, method,
        protocol, TRY_CAST(status AS INT) AS status, TRY_CAST(request_time AS INT) AS request_time,
        TRY_CAST(bytes_sent AS INT) AS bytes_sent, user_agent, email
    FROM judged_lines
    WHERE file_hour IS NOT NULL AND reason IS NULL
),
recent_real AS (
    SELECT * FROM recent WHERE remote_ip <> '10.6.20.97' AND user_agent <> 'monitor-bot/1.0'
),
recent_traffic AS (
    SELECT *, timestamp::DATE AS date, hour(timestamp)::INT AS hour
    FROM recent_real
    WHERE contains(host, '.') AND timestamp IS NOT NULL
),
-- The requested reports, with their problem or else the hours from lo to hi that they cover.
typed_runs AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_hour, '\d{10}') AND start_hour >= '0001'
             THEN try_strptime(start_hour, '%Y%m%d%H') END AS start_at,
        CASE WHEN regexp_full_match(end_hour, '\d{10}') AND end_hour >= '0001'
             THEN try_strptime(end_hour, '%Y%m%d%H') END AS end_at,
        CASE WHEN report = 'daily_counts' AND regexp_full_match(days_ago, '\d{1,4}')
             THEN 24 * TRY_CAST(days_ago AS INT)
             WHEN report = 'hourly_counts' AND regexp_full_match(hours_ago, '\d{1,4}')
             THEN TRY_CAST(hours_ago AS INT) END AS hours_back,
        CASE WHEN report = 'hourly_counts' OR start_date IS NULL
             THEN date_trunc('hour', submitted_at)
             WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
             THEN try_strptime(start_date, '%Y-%m-%d') END AS anchor,
        report IN ('daily_counts', 'hourly_counts') AS relative
    FROM report_runs
),
bounded_runs AS (
    SELECT *,
        CASE WHEN relative THEN anchor - to_hours(nullif(hours_back, 0)) ELSE start_at END AS lo,
        CASE WHEN relative THEN anchor - INTERVAL 1 HOUR ELSE end_at END AS hi
    FROM typed_runs
),
runs AS (
    SELECT *,
        CASE WHEN coalesce(report, '')
                  NOT IN ('daily_counts', 'hourly_counts', 'by_ip', 'by_host', 'login_audit')
             THEN 'unknown_report'
             WHEN (report = 'daily_counts' AND days_ago IS NULL)
               OR (report = 'hourly_counts' AND hours_ago IS NULL)
               OR (NOT relative AND (start_hour IS NULL OR end_hour IS NULL))
               OR (report = 'by_ip' AND remote_ip IS NULL)
               OR (report = 'by_host' AND host IS NULL)
               OR (report <> 'login_audit' AND out_name IS NULL)
             THEN 'missing_argument'
             WHEN lo IS NULL OR hi IS NULL THEN 'bad_argument'
        END AS problem
    FROM bounded_runs
),
-- The size of each run's report, unless it is empty.
run_sizes AS (
    SELECT run_id, count(*) AS request_count,
        CASE report
            WHEN 'daily_counts' THEN count(DISTINCT (r.timestamp::DATE, r.host))
            WHEN 'hourly_counts' THEN count(DISTINCT (date_trunc('hour', r.timestamp), r.host))
            ELSE count(*)
        END AS row_count
    FROM runs JOIN recent r ON r.file_hour BETWEEN lo AND hi
    WHERE CASE WHEN report = 'login_audit'
        THEN r.host = 'finance.example.org' AND r.path = '/OA_HTML/AppsLogin'
        ELSE r.remote_ip <> '10.6.20.97' AND r.user_agent <> 'monitor-bot/1.0' AND CASE report
            WHEN 'by_ip' THEN r.remote_ip = runs.remote_ip
            WHEN 'by_host' THEN r.host = runs.host
            ELSE contains(r.host, '.') AND r.timestamp IS NOT NULL END
        END
    GROUP BY run_id, report
),
-- What each morning's run finds for each audit and day, and the editions that it issues.
audited_files AS (
    SELECT audit_name, file_hour::DATE AS day, count(*) AS n,
        (SELECT min(uploaded_at) FROM log_uploads u WHERE u.file_name = r.file_name) AS uploaded_at
    FROM audit_targets JOIN recent r USING (host, path)
    GROUP BY audit_name, file_hour, file_name
),
audit_days AS (
    SELECT audit_name, DATE '2024-02-26' + n::INT AS day FROM audit_targets, range(14) days(n)
),
mornings AS (
    SELECT day + INTERVAL 29 HOUR AS issued_at FROM audit_days
    UNION SELECT uploaded_at::DATE + to_hours(unnest([5, 29])) FROM log_uploads
),
findings AS (
    SELECT audit_name, day, issued_at,
        coalesce(sum(n) FILTER (uploaded_at <= issued_at), 0)::BIGINT AS row_count
    FROM audit_days JOIN mornings ON issued_at >= day + INTERVAL 29 HOUR
    LEFT JOIN audited_files USING (audit_name, day)
    GROUP BY ALL
),
editions AS (
    SELECT *, (row_number() OVER (PARTITION BY audit_name, day ORDER BY issued_at))::INT AS edition,
        row_count - coalesce(earlier, 0) AS added_count
    FROM (SELECT *, lag(row_count) OVER (PARTITION BY audit_name, day ORDER BY issued_at) AS earlier
          FROM findings)
    WHERE earlier IS NULL OR row_count > earlier
)
