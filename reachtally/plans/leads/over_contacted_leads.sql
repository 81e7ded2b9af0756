-- The addresses with five or more sends within some 168 hours.
WITH sends AS (
    SELECT DISTINCT activity_id, email, createdat
    FROM campaign_activities
    WHERE type = 'emailsSent' AND email IS NOT NULL AND createdat IS NOT NULL
),
windows AS (
    SELECT
        email,
        count(*) OVER (
            PARTITION BY email
            ORDER BY epoch_us(createdat)
            RANGE BETWEEN 168 * 3600000000 - 1 PRECEDING AND CURRENT ROW
        ) AS peak_sends,
        createdat AS peak_at,
        count(*) OVER (PARTITION BY email) AS total_sends
    FROM sends
)
SELECT DISTINCT ON (email) *
FROM windows
WHERE peak_sends >= 5
ORDER BY peak_sends DESC, peak_at
