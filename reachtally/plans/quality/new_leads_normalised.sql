-- Weekly new leads by exact address, and by address without case and outer spaces.
WITH sends AS (
    SELECT
        *,
        lower(trim(email, ' ')) AS address,
        createdat = min(createdat) OVER (PARTITION BY email) AS first_of_email,
        address <> '' AND createdat = min(createdat) OVER (PARTITION BY address) AS first_of_address
    FROM campaign_activities
    WHERE type = 'emailsSent' AND email IS NOT NULL AND createdat IS NOT NULL
)
SELECT
    CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
    count(DISTINCT email) FILTER (first_of_email) AS reported,
    count(DISTINCT address) FILTER (first_of_address) AS normalised
FROM sends
WHERE regexp_matches(campaignname, 'Web[23]') AND (first_of_email OR first_of_address)
GROUP BY ALL
