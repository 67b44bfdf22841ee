WITH weeks AS (
    SELECT monday::DATE AS week_start, host,
        count(*) FILTER (date >= monday) AS request_count,
        count(*) FILTER (date < monday) AS previous_count
    FROM generate_series(TIMESTAMP '2024-01-29', TIMESTAMP '2024-02-19', INTERVAL 7 DAY) s(monday)
    JOIN traffic ON date BETWEEN monday::DATE - 7 AND monday::DATE + 6
    GROUP BY ALL
)
SELECT *, (request_count - previous_count) / nullif(previous_count, 0) AS change_ratio,
    CASE WHEN previous_count = 0 THEN 'new'
         WHEN request_count = 0 THEN 'silent'
         ELSE 'continuing' END AS state
FROM weeks
