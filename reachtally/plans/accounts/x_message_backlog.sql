-- Every account's direct messages by outcome in the snapshot of 2024-08-21.
WITH messages AS (
    SELECT
        twitter_oauth_id,
        min(created_at) AS created_at,
        CASE
            WHEN bool_or(a.status = 'SUCCESS') THEN 'sent'
            WHEN bool_or(a.status = 'FAILED') THEN 'failed'
            WHEN bool_or(a.status = 'SKIPPED') THEN 'skipped'
            ELSE 'pending'
        END AS outcome
    FROM sequence_actions_history AS a
    JOIN outreach_sequences AS s ON s.uuid = a.sequence_id AND s.updated_date = a.updated_date
    WHERE a.updated_date = DATE '2024-08-21'
        AND twitter_oauth_id IS NOT NULL
        AND action_type = 'SEND_TWITTER_DM'
        AND a.status IN ('SUCCESS', 'FAILED', 'SKIPPED', 'PENDING')
    GROUP BY twitter_oauth_id, action_id
)
SELECT
    twitter_oauth_id,
    count(*) FILTER (outcome = 'sent') AS sent,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'pending') AS pending,
    failed / nullif(sent + failed, 0) AS failure_rate,
    min(created_at) FILTER (outcome = 'pending') AS oldest_pending_at
FROM messages
GROUP BY twitter_oauth_id
