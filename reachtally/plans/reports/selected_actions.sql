-- The selected accounts' actions in the snapshot of 2024-08-14.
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
)
SELECT
    action_id,
    sequence_id,
    lead_id,
    created_at,
    CAST(created_at AS DATE) + CAST(6 - dayofweek(created_at) AS INTEGER) AS week_ending,
    action_type,
    status,
    trigger_type
FROM selected
WHERE updated_date = DATE '2024-08-14'
