-- The X numbers of every snapshot, once all rows have arrived.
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
    updated_date,
    count(DISTINCT lead_id) FILTER (action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')
        AS unique_x_dms,
    count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED') AS x_responses
FROM selected
WHERE updated_date - CAST(created_at AS DATE) = dayofweek(updated_date) - dayofweek(created_at)
GROUP BY ALL
