-- Sends, replies and distinct leads by segment and week, with subtotals.
WITH taken AS (
    SELECT
        *,
        CASE
            WHEN contains(campaignname, 'Web3') AND contains(campaignname, 'Web2') THEN 'both'
            WHEN contains(campaignname, 'Web3') THEN 'web3'
            WHEN contains(campaignname, 'Web2') THEN 'web2'
            ELSE 'other'
        END AS part,
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending
    FROM campaign_activities
    WHERE type IN ('emailsSent', 'emailsReplied') AND createdat IS NOT NULL
)
SELECT
    coalesce(part, 'all') AS segment,
    week_ending,
    count(*) FILTER (type = 'emailsSent') AS emails_sent,
    count(*) FILTER (type = 'emailsReplied') AS replies,
    count(DISTINCT email) FILTER (type = 'emailsSent') AS leads_mailed
FROM taken
GROUP BY GROUPING SETS ((part, week_ending), (part), (week_ending), ())
HAVING count(*) > 0
