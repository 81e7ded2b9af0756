-- The X numbers of every account and week in the snapshot of 2024-08-21.
WITH owned AS (
    SELECT s.twitter_oauth_id, a.*
    FROM sequence_actions_history AS a
    JOIN outreach_sequences AS s ON s.uuid = a.sequence_id AND s.updated_date = a.updated_date
    WHERE a.updated_date = DATE '2024-08-21' AND s.twitter_oauth_id IS NOT NULL
)
SELECT
    twitter_oauth_id,
    CAST(created_at AS DATE) + CAST(6 - dayofweek(created_at) AS INTEGER) AS week_ending,
    count(DISTINCT lead_id) FILTER (action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')
        AS unique_x_dms,
    count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED') AS x_responses,
    unique_x_dms + x_responses - count(DISTINCT lead_id) FILTER (
        action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS' OR trigger_type = 'REPLIED'
    ) AS messaged_and_responded
FROM owned
WHERE created_at IS NOT NULL
GROUP BY twitter_oauth_id, week_ending
