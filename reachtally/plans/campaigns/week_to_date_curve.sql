-- Each week's numbers from its Sunday through each of its days.
WITH flagged AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
),
spread AS (
    SELECT
        *,
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
        week_ending - unnest([0, 1, 2, 3, 4, 5, 6]) AS activity_date
    FROM flagged
    WHERE tracked AND createdat IS NOT NULL
)
SELECT
    activity_date,
    week_ending,
    count(*) FILTER (createdat < activity_date + 1 AND type = 'emailsSent') AS emails_sent,
    count(*) FILTER (createdat < activity_date + 1 AND type = 'emailsReplied') AS replies,
    count(DISTINCT email) FILTER (createdat < activity_date + 1 AND type = 'emailsSent')
        AS leads_mailed,
    count(DISTINCT email) FILTER (createdat < activity_date + 1 AND is_first) AS new_leads
FROM spread
GROUP BY ALL
