-- Each tracked campaign's runs of sends that are at most 24 hours apart.
WITH sends AS (
    SELECT
        campaignname,
        createdat,
        createdat - INTERVAL 24 HOUR
            > lag(createdat) OVER (PARTITION BY campaignname ORDER BY createdat) AS after_stall
    FROM campaign_activities
    WHERE type = 'emailsSent' AND createdat IS NOT NULL AND regexp_matches(campaignname, 'Web[23]')
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_stall) OVER (PARTITION BY campaignname ORDER BY createdat) AS run
    FROM sends
)
SELECT
    campaignname,
    min(createdat) AS started_at,
    max(createdat) AS ended_at,
    count(*) AS emails_sent
FROM numbered
GROUP BY campaignname, run
