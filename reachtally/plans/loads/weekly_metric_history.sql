-- Every week's five numbers, and two of them against the week before.
WITH flagged AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
),
weeks AS (
    SELECT
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
        count(*) FILTER (type = 'emailsSent') AS emails_sent,
        count(*) FILTER (type = 'emailsReplied') AS replies,
        count(DISTINCT email) FILTER (is_first) AS new_leads,
        count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
        count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
    FROM flagged
    WHERE tracked AND createdat IS NOT NULL
    GROUP BY ALL
)
SELECT
    weeks.*,
    weeks.emails_sent - coalesce(earlier.emails_sent, 0) AS emails_sent_change,
    weeks.new_leads - coalesce(earlier.new_leads, 0) AS new_leads_change
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.week_ending = weeks.week_ending - 7
