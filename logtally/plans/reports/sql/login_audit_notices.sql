WITH sizes AS (
    SELECT audit_name, recipients, count(line_id) AS row_count
    FROM audit_targets LEFT JOIN recent USING (host, path)
    GROUP BY ALL
)
SELECT DISTINCT audit_name, trim(piece, ' ') AS recipient, row_count,
    audit_name || ' access logs report' AS subject
FROM sizes, unnest(string_split(recipients, ',')) pieces(piece)
WHERE trim(piece, ' ') <> ''
