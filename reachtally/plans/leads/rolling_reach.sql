-- The distinct leads of tracked campaigns over the trailing 1, 7 and 28 days.
WITH covered AS (
    SELECT email, CAST(createdat AS DATE) AS day, CAST(unnest(range(28)) AS INTEGER) AS age
    FROM campaign_activities
    WHERE type = 'emailsSent' AND email IS NOT NULL AND createdat IS NOT NULL
        AND regexp_matches(campaignname, 'Web[23]')
)
SELECT
    day + age AS activity_date,
    count(DISTINCT email) FILTER (age < 1) AS leads_1d,
    count(DISTINCT email) FILTER (age < 7) AS leads_7d,
    count(DISTINCT email) AS leads_28d
FROM covered
GROUP BY ALL
