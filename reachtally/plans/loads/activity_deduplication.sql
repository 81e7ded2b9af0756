-- The latest load of every activity.
SELECT
    activity_id,
    createdat,
    type,
    email,
    campaignname,
    loaded_at,
    min(loaded_at) OVER (PARTITION BY activity_id) AS first_loaded_at,
    count(*) OVER (PARTITION BY activity_id) AS copies
FROM campaign_activities
QUALIFY 1 = row_number() OVER (
    PARTITION BY activity_id
    ORDER BY
        loaded_at DESC,
        createdat DESC NULLS LAST,
        type DESC NULLS LAST,
        email DESC NULLS LAST,
        campaignname DESC NULLS LAST
)
