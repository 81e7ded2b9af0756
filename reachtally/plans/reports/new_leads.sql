-- The number for the weeks of 2024-08-14 and 2024-08-19; null for a week without tracked rows.
WITH flagged AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
),
weeks AS (
    SELECT
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS saturday,
        count(DISTINCT email) FILTER (is_first) AS number
    FROM flagged
    WHERE tracked
    GROUP BY saturday
)
SELECT
    (SELECT number FROM weeks WHERE saturday = DATE '2024-08-17') AS total_unique_leads,
    (SELECT number FROM weeks WHERE saturday = DATE '2024-08-24') AS weekly_new_leads
