SELECT *
FROM access_records
WHERE file_name IN (
    SELECT strftime(h, '%Y%m%d%H') || '.nginx.access.csv'
    FROM generate_series(
        TIMESTAMP '2024-01-22 06:00', TIMESTAMP '2024-02-26 17:00', INTERVAL 1 HOUR) hours(h))
