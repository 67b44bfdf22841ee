WITH slots AS (
    SELECT host, (isodow(date) - 1) * 24 + hour AS slot, count(*) AS n
    FROM traffic WHERE date BETWEEN '2024-01-22' AND '2024-02-25' GROUP BY ALL
),
stretches AS (
    SELECT host, start,
        coalesce(sum(n) FILTER ((slot - start + 168) % 168 < 4), 0)::BIGINT AS window_count,
        sum(n)::BIGINT AS request_count
    FROM slots, range(168) starts(start)
    GROUP BY ALL
)
SELECT host, (start // 24 + 1)::INT AS weekday, (start % 24)::INT AS hour, window_count,
    request_count
FROM stretches
QUALIFY row_number() OVER (PARTITION BY host ORDER BY window_count, start) = 1
