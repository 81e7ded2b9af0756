-- The distinct leads in the snapshots and weeks of 2024-08-14 and 2024-08-19.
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
    count(DISTINCT lead_id) FILTER (
        updated_date = DATE '2024-08-14'
        AND CAST(created_at AS DATE) BETWEEN DATE '2024-08-11' AND DATE '2024-08-17'
    ) AS total_unique_x_dms,
    count(DISTINCT lead_id) FILTER (
        updated_date = DATE '2024-08-19'
        AND CAST(created_at AS DATE) BETWEEN DATE '2024-08-18' AND DATE '2024-08-24'
    ) AS weekly_unique_x_dms
FROM selected
WHERE action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS'
