-- The weekly count of emails sent under five counting rules.
WITH sends AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        timezone('UTC', timezone('America/Los_Angeles', createdat)) AS utc
    FROM campaign_activities
    WHERE type = 'emailsSent'
        AND createdat IS NOT NULL
        AND regexp_matches(campaignname, '[Ww][Ee][Bb][23]')
),
local_weeks AS (
    SELECT
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
        count(*) FILTER (tracked) AS reported,
        count(*) FILTER (tracked AND CAST(createdat AS TIME) = TIME '00:00:00') AS midnight_only,
        count(DISTINCT activity_id) FILTER (tracked) AS distinct_ids,
        count(*) AS any_case
    FROM sends
    GROUP BY ALL
),
utc_weeks AS (
    SELECT
        CAST(utc AS DATE) + CAST(6 - dayofweek(utc) AS INTEGER) AS week_ending,
        count(*) AS by_utc_week
    FROM sends
    WHERE tracked
    GROUP BY ALL
)
SELECT
    week_ending,
    coalesce(reported, 0) AS reported,
    coalesce(midnight_only, 0) AS midnight_only,
    coalesce(distinct_ids, 0) AS distinct_ids,
    coalesce(by_utc_week, 0) AS by_utc_week,
    coalesce(any_case, 0) AS any_case
FROM local_weeks
FULL JOIN utc_weeks USING (week_ending)
