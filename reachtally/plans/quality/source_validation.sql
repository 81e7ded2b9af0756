-- A profile of every column that the reports read.
WITH cells AS (
    SELECT 'campaign_activities' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM campaign_activities)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sequence_actions_history' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sequence_actions_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'outreach_sequences' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM outreach_sequences)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
profiled AS (
    SELECT 'campaign_activities' AS table_name, unnest([
        'createdat', 'type', 'email', 'campaignname'
    ]) AS column_name
    UNION ALL
    SELECT 'sequence_actions_history' AS table_name, unnest([
        'sequence_id', 'lead_id', 'created_at', 'action_type', 'status', 'trigger_type',
        'updated_date'
    ]) AS column_name
    UNION ALL
    SELECT 'outreach_sequences' AS table_name, unnest([
        'uuid', 'twitter_oauth_id', 'updated_date'
    ]) AS column_name
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(DISTINCT value) AS distinct_count
FROM profiled
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
