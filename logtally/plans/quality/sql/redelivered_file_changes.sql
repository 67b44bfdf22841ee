WITH old AS (
    SELECT * FROM access_records
    WHERE file_name IN (SELECT file_name FROM line_fields WHERE file_hour IS NOT NULL)
), new AS (
    SELECT recent.* EXCLUDE (line_id, file_hour) REPLACE (f[1] AS timestamp)
    FROM recent JOIN line_fields USING (line_id)
    WHERE recent.file_name IN (SELECT file_name FROM access_records)
), fates AS (
    SELECT file_name, 'kept' AS fate FROM (FROM old INTERSECT ALL FROM new)
    UNION ALL SELECT file_name, 'removed' FROM (FROM old EXCEPT ALL FROM new)
    UNION ALL SELECT file_name, 'added' FROM (FROM new EXCEPT ALL FROM old)
)
SELECT file_name, count(*) FILTER (fate = 'kept') AS kept_count,
    count(*) FILTER (fate = 'removed') AS removed_count,
    count(*) FILTER (fate = 'added') AS added_count
FROM fates
GROUP BY file_name
