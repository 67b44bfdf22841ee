SELECT audit_name, day, edition, issued_at, row_count, added_count,
    edition = max(edition) OVER (PARTITION BY audit_name, day) AS latest
FROM editions
