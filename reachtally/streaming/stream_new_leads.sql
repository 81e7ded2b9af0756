-- The first sends and new leads of every week, once all rows have arrived.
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
    CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
    count(DISTINCT email) AS first_sends,
    count(DISTINCT email) FILTER (tracked) AS new_leads
FROM flagged
WHERE is_first AND email IS NOT NULL
GROUP BY ALL
