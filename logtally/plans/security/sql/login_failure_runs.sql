WITH attempts AS (
    SELECT host, remote_ip, timestamp, status = 302 AS success,
        row_number() OVER (PARTITION BY host, remote_ip ORDER BY timestamp, status = 302) AS turn
    FROM archive SEMI JOIN audit_targets USING (host, path)
    WHERE method = 'POST' AND status IN (302, 401, 403)
      AND remote_ip IS NOT NULL AND timestamp IS NOT NULL
),
marked AS (
    SELECT *,
        lag(success) OVER own OR timestamp > lag(timestamp) OVER own + INTERVAL 600 SECOND AS fresh,
        CASE WHEN lead(success) OVER own
              AND lead(timestamp) OVER own <= timestamp + INTERVAL 600 SECOND
             THEN lead(timestamp) OVER own END AS success_at
    FROM attempts
    WINDOW own AS (PARTITION BY host, remote_ip ORDER BY turn)
),
numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY host, remote_ip ORDER BY turn) AS run
    FROM marked
)
SELECT host, remote_ip, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS failure_count, max(success_at) AS succeeded_at
FROM numbered
WHERE NOT success
GROUP BY host, remote_ip, run
HAVING count(*) >= 5
