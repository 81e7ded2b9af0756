-- The four counts of every week, once all rows have arrived.
SELECT
    CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
    count(*) FILTER (type = 'emailsSent') AS emails_sent,
    count(*) FILTER (type = 'emailsReplied') AS replies,
    count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
    count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
FROM campaign_activities
WHERE regexp_matches(campaignname, 'Web[23]') AND createdat IS NOT NULL
GROUP BY ALL
