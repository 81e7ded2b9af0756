-- The five numbers per week and time of day since 2024-08-07 00:00 UTC, given in local time.
WITH flagged AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
)
SELECT
    createdat + to_days(CAST(6 - dayofweek(createdat) AS INTEGER)) AS week_ending,
    count(*) FILTER (type = 'emailsSent') AS emails_sent,
    count(*) FILTER (type = 'emailsReplied') AS replies,
    count(DISTINCT email) FILTER (is_first) AS new_leads,
    count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
    count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
FROM flagged
WHERE tracked AND createdat >= TIMESTAMP '2024-08-06 17:00:00'
GROUP BY ALL
