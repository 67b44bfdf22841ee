SELECT host,
    CASE WHEN regexp_matches(agent, 'bot|crawl|spider') THEN 'robot'
         WHEN NOT starts_with(agent, 'mozilla/') THEN 'tool'
         WHEN regexp_matches(agent, 'mobile|tablet') THEN 'mobile'
         ELSE 'desktop' END AS kind,
    count(*) AS request_count, count(DISTINCT remote_ip) AS address_count,
    count(*) / sum(count(*)) OVER (PARTITION BY host) AS share
FROM (
    SELECT *,
        translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS agent
    FROM traffic
)
GROUP BY 1, 2
