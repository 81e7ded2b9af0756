-- The size of each partition of the three sources, and what came from 2024-08-15 on.
WITH landed AS (
    SELECT
        'campaign_activities' AS table_name,
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS partition_date,
        loaded_at AS arrival,
        CAST(activity_id AS TEXT) AS id
    FROM campaign_activities
    UNION ALL
    SELECT 'sequence_actions_history', updated_date, updated_date, CAST(action_id AS TEXT)
    FROM sequence_actions_history
    UNION ALL
    SELECT 'outreach_sequences', updated_date, updated_date, uuid FROM outreach_sequences
)
SELECT
    table_name,
    partition_date,
    count(*) AS row_count,
    count(*) - count(*) FILTER (arrival < TIMESTAMP '2024-08-15') AS added_rows,
    count(DISTINCT id) AS distinct_ids
FROM landed
GROUP BY ALL
