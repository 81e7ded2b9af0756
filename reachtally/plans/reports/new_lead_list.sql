-- Every address whose first send came from a tracked campaign.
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
    email,
    createdat AS first_email_sent,
    CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
    min(flagged.campaignname) FILTER (tracked) AS campaignname,
    count(DISTINCT flagged.campaignname) AS tied_campaigns
FROM flagged
WHERE is_first AND email IS NOT NULL
GROUP BY email, createdat
HAVING bool_or(tracked)
