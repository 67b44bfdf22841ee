SELECT host, path, count(*) AS request_estimate, sum(count(*)) OVER ()::BIGINT AS total_count
FROM traffic
WHERE path IS NOT NULL
GROUP BY host, path
QUALIFY 500 * request_estimate >= total_count
