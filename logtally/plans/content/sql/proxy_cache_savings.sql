WITH urls AS (
    SELECT host, count(*) AS n, sum(coalesce(bytes_sent, 0)) AS bytes,
        list([epoch(timestamp)::BIGINT, 1, coalesce(bytes_sent, 0)]
            ORDER BY timestamp, coalesce(bytes_sent, 0) DESC) AS requests
    FROM archive
    WHERE method = 'GET' AND status = 200 AND contains(host, '.') AND path IS NOT NULL
      AND account IS NULL AND timestamp IS NOT NULL
    GROUP BY host, path, coalesce(params, '')
), replayed AS (
    -- The state is the time of the last miss, and the number and bytes of all misses.
    SELECT *, list_reduce(requests, lambda s, r: CASE WHEN r[1] < s[1] + lifetime_seconds
        THEN s ELSE [r[1], s[2] + 1, s[3] + r[3]] END) AS misses
    FROM urls, (VALUES (60), (3600), (86400)) lifetimes(lifetime_seconds)
)
SELECT host, lifetime_seconds, sum(n)::BIGINT AS request_count,
    sum(n - misses[2])::BIGINT AS hit_count, sum(bytes)::BIGINT AS bytes_total,
    sum(bytes - misses[3])::BIGINT AS bytes_saved
FROM replayed GROUP BY ALL
