-- The enrolments mailed at each step of each campaign, and what was logged for them at that step.
SELECT
    campaignname,
    sequencestep,
    count(DISTINCT leadid) AS mailed,
    count(DISTINCT leadid) FILTER (type = 'emailsOpened') AS opened,
    count(DISTINCT leadid) FILTER (type = 'emailsReplied') AS replied,
    count(DISTINCT leadid) FILTER (type = 'emailsBounced') AS bounced,
    count(DISTINCT leadid) FILTER (type = 'emailsUnsubscribed') AS unsubscribed,
    replied / mailed AS reply_rate
FROM campaign_activities
SEMI JOIN (SELECT * FROM campaign_activities WHERE type = 'emailsSent')
    USING (campaignname, sequencestep, leadid)
GROUP BY campaignname, sequencestep
