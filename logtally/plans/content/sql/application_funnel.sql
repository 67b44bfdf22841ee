WITH views AS (
    SELECT DISTINCT host, [remote_ip, user_agent] AS visitor, timestamp AS seen, path
    FROM traffic WHERE status = 200
), reached AS (
    SELECT a.host,
        [count(DISTINCT a.visitor), count(DISTINCT b.visitor), count(DISTINCT c.visitor)] AS counts
    FROM views a
    LEFT JOIN views b ON b.host = a.host AND b.visitor = a.visitor
        AND ends_with(b.path, '/apply/step-1')
        AND b.seen > a.seen AND b.seen <= a.seen + INTERVAL 1 HOUR
    LEFT JOIN views c ON c.host = b.host AND c.visitor = b.visitor
        AND ends_with(c.path, '/apply/step-2')
        AND c.seen > b.seen AND c.seen <= a.seen + INTERVAL 1 HOUR
    WHERE a.path = '/' GROUP BY a.host
)
SELECT host, step, counts[step] AS visitor_count, counts[step] / counts[1] AS share
FROM reached, (VALUES (1), (2), (3)) steps(step)
