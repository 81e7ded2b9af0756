-- Each week's mailed leads by how they relate to the week before.
WITH active AS (
    SELECT DISTINCT
        email,
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week,
        week = min(week) OVER (PARTITION BY email) AS is_first
    FROM campaign_activities
    WHERE type = 'emailsSent' AND email IS NOT NULL AND createdat IS NOT NULL
)
SELECT
    coalesce(this.week, earlier.week + 7) AS week_ending,
    count(*) FILTER (this.is_first) AS new_leads,
    count(*) FILTER (this.email = earlier.email) AS continuing_leads,
    count(*) FILTER (NOT this.is_first AND earlier.email IS NULL) AS returning_leads,
    count(*) FILTER (this.email IS NULL) AS lapsed_leads
FROM active AS this
FULL JOIN active AS earlier ON this.email = earlier.email AND this.week = earlier.week + 7
GROUP BY ALL
