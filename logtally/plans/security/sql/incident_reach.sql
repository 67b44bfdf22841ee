WITH RECURSIVE links AS MATERIALIZED (
    SELECT account, remote_ip, count(*) OVER (PARTITION BY remote_ip) AS users
    FROM (SELECT DISTINCT account, remote_ip FROM archive)
    WHERE account IS NOT NULL AND remote_ip IS NOT NULL
),
kept AS (SELECT * FROM links WHERE users <= 5 OR remote_ip = '203.0.113.66'),
edges AS MATERIALIZED (
    SELECT 'address' AS kind, remote_ip AS name, 'account' AS to_kind, account AS to_name FROM kept
    UNION ALL SELECT 'account', account, 'address', remote_ip FROM kept
),
walks AS (
    SELECT 'address' AS kind, '203.0.113.66' AS name, 0 AS hops
    UNION
    SELECT to_kind, to_name, hops + 1 FROM walks JOIN edges USING (kind, name) WHERE hops < 8
)
SELECT kind, name, min(hops) AS hops FROM walks GROUP BY kind, name
