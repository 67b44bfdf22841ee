SELECT DISTINCT audit_name, day, edition, issued_at, row_count, trim(piece, ' ') AS recipient,
    audit_name || ' access logs report' AS subject,
    audit_name || '/' || audit_name || strftime(day, '_%Y%m%d00_%Y%m%d23.csv') AS report_name
FROM editions JOIN audit_targets USING (audit_name), unnest(string_split(recipients, ',')) p(piece)
WHERE trim(piece, ' ') <> ''
