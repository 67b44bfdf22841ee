SELECT site, count(DISTINCT host) AS spelling_count,
    count(*) FILTER (is_real) AS real_count, count(*) FILTER (NOT is_real) AS noise_count,
    min(timestamp) FILTER (is_real) AS first_real_at,
    max(timestamp) FILTER (is_real) AS last_real_at
FROM (
    SELECT *,
        regexp_replace(regexp_replace(lower(trim(host, ' ')), ':\d+$', ''), '\.$', '') AS site,
        coalesce(remote_ip <> '10.6.20.97' AND user_agent <> 'monitor-bot/1.0', false) AS is_real
    FROM archive
)
WHERE timestamp IS NOT NULL AND contains(site, '.')
GROUP BY site
