SELECT * REPLACE (
    CASE WHEN NOT masked THEN remote_ip
         WHEN regexp_full_match(remote_ip, '(\d{1,3}\.){3}\d{1,3}')
         THEN regexp_replace(remote_ip, '\d+$', '0') END AS remote_ip,
    CASE WHEN NOT masked THEN params END AS params,
    CASE WHEN NOT masked THEN email END AS email)
FROM (SELECT *, left(file_name, 8) < '20240213' AS masked FROM access_records)
WHERE left(file_name, 8) >= '20240125'
