-- The groups of addresses that shared enrolments connect, by transitive closure.
WITH RECURSIVE addressed AS (
    SELECT *, lower(trim(email, ' ')) AS address FROM campaign_activities WHERE address <> ''
),
enrolments AS (
    SELECT DISTINCT address, leadid FROM addressed
),
links AS (
    SELECT DISTINCT a.address, b.address AS neighbour
    FROM enrolments AS a
    JOIN enrolments AS b USING (leadid)
),
reached(address, member) AS (
    SELECT address, address FROM enrolments
    UNION
    SELECT reached.address, neighbour FROM reached JOIN links ON links.address = member
),
firsts AS (
    SELECT address AS member, min(createdat) FILTER (type = 'emailsSent') AS first_sent
    FROM addressed
    GROUP BY ALL
)
SELECT
    address,
    min(member) AS group_address,
    count(*) AS group_size,
    min(first_sent) AS group_first_sent
FROM reached
JOIN firsts USING (member)
GROUP BY ALL
