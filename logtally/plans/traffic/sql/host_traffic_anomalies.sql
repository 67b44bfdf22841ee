WITH counts AS (
    SELECT host, date, count(*) AS n
    FROM traffic WHERE date BETWEEN '2024-01-22' AND '2024-02-26' GROUP BY ALL
),
series AS (
    SELECT host, date, coalesce(n, 0) AS request_count, isodow(date) >= 6 AS weekend
    FROM (
        SELECT host, DATE '2024-01-22' + i::INT AS date
        FROM (SELECT host FROM counts GROUP BY host HAVING count(*) >= 7), range(36) days(i)
    ) LEFT JOIN counts USING (host, date)
),
levels AS (
    SELECT *, median(request_count) OVER (PARTITION BY host, weekend) AS usual_count FROM series
)
SELECT host, date, request_count, usual_count,
    (request_count - usual_count) / greatest(
        median(abs(request_count - usual_count)) OVER (PARTITION BY host, weekend), 5) AS score
FROM levels
QUALIFY abs(score) > 5
