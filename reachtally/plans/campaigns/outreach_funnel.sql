-- Per campaign, the addresses that reached each stage in order.
WITH started AS (
    SELECT
        *,
        min(createdat) FILTER (type = 'emailsSent') OVER one_lead AS mailed_at,
        min(createdat) FILTER (type = 'linkedinSent') OVER one_lead AS requested_at
    FROM campaign_activities
    WHERE campaignname IS NOT NULL AND email IS NOT NULL AND createdat IS NOT NULL
    WINDOW one_lead AS (PARTITION BY campaignname, email)
),
followed AS (
    SELECT
        *,
        min(createdat) FILTER (type = 'emailsOpened' AND createdat >= mailed_at)
            OVER (PARTITION BY campaignname, email) AS opened_at
    FROM started
    WHERE mailed_at IS NOT NULL OR requested_at IS NOT NULL
)
SELECT
    campaignname,
    count(DISTINCT email) FILTER (mailed_at IS NOT NULL) AS mailed,
    count(DISTINCT email) FILTER (opened_at IS NOT NULL) AS opened,
    count(DISTINCT email) FILTER (type = 'emailsReplied' AND createdat >= opened_at) AS replied,
    count(DISTINCT email) FILTER (type = 'emailsReplied' AND createdat >= mailed_at) AS replied_any,
    count(DISTINCT email) FILTER (requested_at IS NOT NULL) AS requested,
    count(DISTINCT email) FILTER (type = 'linkedinInviteDone' AND createdat >= requested_at)
        AS invited
FROM followed
GROUP BY campaignname
