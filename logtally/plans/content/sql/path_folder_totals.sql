SELECT host, array_to_string(parts[1:depth], '/') || '/' AS folder, depth::INT AS depth,
    count(*) AS request_count, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total
FROM (SELECT *, string_split(path, '/') AS parts FROM traffic WHERE starts_with(path, '/'))
JOIN range(1, 4) depths(depth) ON depth < len(parts)
GROUP BY 1, 2, 3
