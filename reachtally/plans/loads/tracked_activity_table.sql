-- Every dated activity of a tracked campaign, with its UTC time and its week. DuckDB gives an hour
-- that a clock change repeats its later offset, so the earlier one is taken by hand.
WITH tracked AS (
    SELECT *, timezone('America/Los_Angeles', createdat) AS instant
    FROM campaign_activities
    WHERE regexp_matches(campaignname, 'Web[23]') AND createdat IS NOT NULL
)
SELECT
    activity_id,
    createdat,
    CASE
        WHEN timezone('America/Los_Angeles', instant - INTERVAL 1 HOUR) = createdat
        THEN timezone('UTC', instant - INTERVAL 1 HOUR)
        ELSE timezone('UTC', instant)
    END AS createdat_utc,
    CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
    type,
    email,
    campaignname
FROM tracked
