SELECT host, path, row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, path)::INT AS rank,
    count(*) AS request_count, count(DISTINCT remote_ip) AS address_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total
FROM traffic
WHERE path IS NOT NULL
GROUP BY host, path
QUALIFY rank <= 20
