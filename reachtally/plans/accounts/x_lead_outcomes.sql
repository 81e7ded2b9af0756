-- Each messaged lead's first message and first response since, as of 2024-08-21.
WITH selected AS (
    SELECT *
    FROM sequence_actions_history AS a
    WHERE EXISTS (
        SELECT 1
        FROM outreach_sequences AS s
        WHERE s.uuid = a.sequence_id
            AND s.updated_date = a.updated_date
            AND s.twitter_oauth_id IN (411, 522)
    )
),
kept AS (
    SELECT
        *,
        action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS' AS is_message,
        min(created_at) FILTER (is_message) OVER (PARTITION BY lead_id) AS first_dm_at
    FROM selected
    WHERE updated_date = DATE '2024-08-21' AND lead_id IS NOT NULL
)
SELECT
    lead_id,
    first_dm_at,
    count(DISTINCT action_id) FILTER (is_message) AS dms,
    min(created_at) FILTER (trigger_type = 'REPLIED') AS responded_at,
    (epoch_us(responded_at) - epoch_us(first_dm_at)) / 3600e6 AS hours_to_response
FROM kept
WHERE created_at >= first_dm_at
GROUP BY lead_id, first_dm_at
