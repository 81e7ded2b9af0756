-- The five numbers and the reply rate of every campaign and week.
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
    campaignname,
    CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
    tracked,
    count(*) FILTER (type = 'emailsSent') AS emails_sent,
    count(*) FILTER (type = 'emailsReplied') AS replies,
    count(DISTINCT email) FILTER (is_first) AS new_leads,
    count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
    count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent,
    replies / nullif(emails_sent, 0) AS reply_rate
FROM flagged
WHERE campaignname IS NOT NULL AND createdat IS NOT NULL
GROUP BY campaignname, week_ending, tracked
