WITH visitors AS (
    SELECT host, min(date_trunc('week', date))::DATE AS cohort_week,
        list(DISTINCT date_trunc('week', date)::DATE) AS weeks
    FROM traffic WHERE date BETWEEN '2024-01-22' AND '2024-02-25'
    GROUP BY host, remote_ip
)
SELECT host, cohort_week, later::INT AS weeks_later, count(*) AS cohort_size,
    count(*) FILTER (list_contains(weeks, cohort_week + 7 * later::INT)) AS active_count,
    active_count / cohort_size AS share
FROM visitors, range(5) numbers(later)
WHERE cohort_week + 7 * later::INT <= '2024-02-25'
GROUP BY host, cohort_week, later
