SELECT timestamp::DATE AS date, remote_ip, count(*) AS request_count,
    count(*) FILTER (status = 404) AS not_found_count,
    count(DISTINCT path) FILTER (status = 404) AS missing_path_count,
    count(DISTINCT host) AS host_count,
    EXISTS (FROM noise_rules WHERE match_field = 'remote_ip' AND match_value = remote_ip) AS listed
FROM archive
WHERE remote_ip IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
HAVING 2 * not_found_count >= request_count AND missing_path_count >= 10
