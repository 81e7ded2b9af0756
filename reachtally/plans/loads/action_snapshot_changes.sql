-- The actions whose set of rows differs between consecutive snapshots.
WITH calendar AS (
    SELECT updated_date, lag(updated_date) OVER (ORDER BY updated_date) AS previous_date
    FROM sequence_actions_history
    WHERE updated_date IS NOT NULL
    GROUP BY updated_date
),
states AS (
    SELECT
        updated_date AS day,
        action_id,
        list_sort(list(DISTINCT CAST(
            json_array(sequence_id, lead_id, created_at, action_type, status, trigger_type)
            AS VARCHAR
        ))) AS state
    FROM sequence_actions_history
    GROUP BY ALL
),
newer AS (SELECT * FROM calendar JOIN states ON day = updated_date WHERE previous_date IS NOT NULL),
older AS (SELECT * FROM calendar JOIN states ON day = previous_date)
SELECT
    updated_date,
    action_id,
    previous_date,
    CASE
        WHEN older.state IS NULL THEN 'added'
        WHEN newer.state IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind
FROM newer
FULL JOIN older USING (updated_date, previous_date, action_id)
WHERE newer.state IS DISTINCT FROM older.state
