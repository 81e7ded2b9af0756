-- The share of each week's new leads that replied within one to eight weeks.
WITH flagged AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
),
horizons AS (
    SELECT email, createdat AS sent_at, CAST(unnest(range(1, 9)) AS INTEGER) AS within_weeks
    FROM flagged
    WHERE is_first AND tracked AND email IS NOT NULL
)
SELECT
    CAST(sent_at AS DATE) + CAST(6 - dayofweek(sent_at) AS INTEGER) AS cohort_week,
    within_weeks,
    count(DISTINCT h.email) AS leads,
    count(DISTINCT r.email) AS replied,
    count(DISTINCT r.email) / count(DISTINCT h.email) AS reply_share
FROM horizons AS h
LEFT JOIN (SELECT * FROM campaign_activities WHERE type = 'emailsReplied') AS r
    ON r.email = h.email
    AND r.createdat >= sent_at
    AND r.createdat < sent_at + to_hours(168 * within_weeks)
GROUP BY ALL
