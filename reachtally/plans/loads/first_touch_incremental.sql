-- Every first send, computed with and without the loads since 2024-08-15.
SELECT
    email,
    min(createdat) AS first_email_sent,
    min(createdat) FILTER (loaded_at < TIMESTAMP '2024-08-15') AS previous_first_sent,
    CASE
        WHEN previous_first_sent IS NULL THEN 'inserted'
        WHEN first_email_sent < previous_first_sent THEN 'moved'
        ELSE 'kept'
    END AS outcome
FROM campaign_activities
WHERE type = 'emailsSent' AND email IS NOT NULL AND createdat IS NOT NULL
GROUP BY email
