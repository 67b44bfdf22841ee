SELECT run_id, CASE WHEN problem IS NULL THEN 'done' ELSE 'rejected' END AS state,
    CASE WHEN problem IS NULL THEN coalesce(row_count, 0) END AS row_count,
    CASE WHEN problem IS NULL THEN coalesce(request_count, 0) END AS request_count
FROM runs LEFT JOIN run_sizes USING (run_id)
