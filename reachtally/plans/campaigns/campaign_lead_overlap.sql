-- The addresses that each campaign shares with the campaign that reached them first.
WITH sends AS (
    SELECT
        email,
        campaignname AS other_campaign,
        first_value(campaignname)
            OVER (PARTITION BY email ORDER BY createdat, campaignname NULLS LAST) AS first_campaign,
        count(DISTINCT email) OVER (PARTITION BY campaignname) AS audience
    FROM campaign_activities
    WHERE type = 'emailsSent' AND email IS NOT NULL AND createdat IS NOT NULL
)
SELECT
    first_campaign,
    other_campaign,
    count(DISTINCT email) AS shared_leads,
    count(DISTINCT email) / audience AS share_of_other
FROM sends
WHERE other_campaign IS NOT NULL AND other_campaign IS DISTINCT FROM first_campaign
GROUP BY first_campaign, other_campaign, audience
