-- The five numbers over the midnight rows in the week of 2024-08-14; null if there is none.
WITH flagged AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
),
midnights AS (
    SELECT
        count(*) FILTER (type = 'emailsSent') AS emails_sent,
        count(*) FILTER (type = 'emailsReplied') AS replies,
        count(DISTINCT email) FILTER (is_first) AS new_leads,
        count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
        count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
    FROM flagged
    WHERE tracked
        AND CAST(createdat AS DATE) BETWEEN DATE '2024-08-11' AND DATE '2024-08-17'
        AND CAST(createdat AS TIME) = TIME '00:00:00'
    HAVING count(*) > 0
)
SELECT
    max(emails_sent) AS total_emails_sent,
    max(replies) AS total_replies,
    max(new_leads) AS total_unique_leads,
    max(li_requests_sent) AS total_li_requests_sent,
    max(li_messages_sent) AS total_li_messages_sent
FROM midnights
