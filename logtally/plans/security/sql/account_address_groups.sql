WITH RECURSIVE links AS MATERIALIZED (
    SELECT account, remote_ip, count(*) OVER (PARTITION BY remote_ip) AS users
    FROM (SELECT DISTINCT account, remote_ip FROM archive)
    WHERE account IS NOT NULL AND remote_ip IS NOT NULL
),
ties AS MATERIALIZED (
    SELECT DISTINCT a.account AS source, b.account AS target
    FROM links a JOIN links b USING (remote_ip)
    WHERE a.users <= 5
),
reached AS (
    SELECT account, account AS origin FROM links
    UNION
    SELECT target, origin FROM reached JOIN ties ON source = account WHERE origin < target
),
members AS (SELECT account, min(origin) AS group_name FROM reached GROUP BY account)
SELECT account, group_name, account_count, address_count
FROM members
JOIN (
    SELECT group_name, count(DISTINCT account) AS account_count,
        count(DISTINCT remote_ip) FILTER (users <= 5) AS address_count
    FROM members JOIN links USING (account)
    GROUP BY group_name
) USING (group_name)
