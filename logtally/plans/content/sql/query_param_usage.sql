SELECT host, regexp_extract(piece, '^[^=]*') AS name, count(DISTINCT request) AS request_count,
    count(*) AS piece_count, count(DISTINCT regexp_replace(piece, '^[^=]*=?', '')) AS value_count
FROM (
    SELECT host, request, unnest(string_split(params, '&')) AS piece
    FROM (SELECT *, row_number() OVER () AS request FROM traffic)
)
WHERE regexp_extract(piece, '^[^=]*') <> ''
GROUP BY 1, 2
