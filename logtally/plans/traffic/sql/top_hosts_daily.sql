WITH ranked AS (
    SELECT date, host,
        row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, host)::INT AS rank,
        count(*) AS request_count, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
    FROM traffic
    GROUP BY date, host
)
SELECT today.*, earlier.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier ON earlier.host = today.host AND earlier.date = today.date - 1
WHERE today.rank <= 10
