WITH texts AS (
    SELECT remote_ip AS text FROM access_records
    UNION SELECT split_part(cidr, '/', 1) FROM address_blocks
),
numbers AS (
    SELECT text, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number
    FROM (SELECT text, TRY_CAST(string_split(text, '.') AS UTINYINT[])::BIGINT[] AS o FROM texts)
    WHERE len(o) = 4 AND text = o[1] || '.' || o[2] || '.' || o[3] || '.' || o[4]
),
blocks AS (
    SELECT block_id, network_name, bits, number >> (32 - bits) << (32 - bits) AS lowest
    FROM address_blocks
    JOIN numbers ON text = split_part(cidr, '/', 1)
    JOIN range(33) lengths(bits) ON cidr = text || '/' || bits
),
holders AS (
    SELECT text AS remote_ip, coalesce(network_name, '(unnamed)') AS name
    FROM numbers JOIN blocks ON number >= lowest AND number < lowest + (1::BIGINT << (32 - bits))
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY bits DESC, block_id) = 1
)
SELECT coalesce(name, '(unmatched)') AS network, count(*) AS request_count,
    count(DISTINCT remote_ip) AS address_count, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total
FROM access_records LEFT JOIN holders USING (remote_ip)
GROUP BY 1
