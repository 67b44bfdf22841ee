WITH used AS (SELECT * FROM archive WHERE host = 'finance.example.org' AND timestamp IS NOT NULL),
logins AS (
    SELECT *, (
        SELECT first(u.account ORDER BY u.timestamp, u.account)
        FROM used u
        WHERE u.remote_ip = l.remote_ip AND u.user_agent = l.user_agent AND u.account IS NOT NULL
          AND u.timestamp BETWEEN l.timestamp AND l.timestamp + INTERVAL 600 SECOND
    ) AS later
    FROM used l
    WHERE path = '/OA_HTML/AppsLogin'
)
SELECT timestamp, remote_ip, method, status, coalesce(l.account, later) AS account,
    CASE WHEN l.account IS NOT NULL THEN 'own'
         WHEN later IS NOT NULL THEN 'later'
         ELSE 'none' END AS basis
FROM logins l
