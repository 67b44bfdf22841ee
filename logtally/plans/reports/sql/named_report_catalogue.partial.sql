SELECT report_name, run_id, report, count(*) OVER (PARTITION BY report_name) - 1 AS replaced_count,
    coalesce(row_count, 0) AS row_count
FROM (
    SELECT *, CASE WHEN report = 'login_audit'
        THEN format('finance_logins/finance_logins_{}_{}.csv', start_hour, end_hour)
        ELSE out_name END AS report_name
    FROM runs WHERE problem IS NULL
) LEFT JOIN run_sizes USING (run_id)
QUALIFY row_number() OVER (PARTITION BY report_name ORDER BY submitted_at DESC, run_id DESC) = 1
