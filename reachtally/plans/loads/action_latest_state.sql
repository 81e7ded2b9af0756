-- Every action as its last snapshot shows it.
SELECT
    action_id,
    sequence_id,
    lead_id,
    created_at,
    action_type,
    status,
    trigger_type,
    min(updated_date) OVER (PARTITION BY action_id) AS first_seen,
    updated_date AS last_seen,
    count(DISTINCT updated_date) OVER (PARTITION BY action_id) AS snapshots,
    updated_date = max(updated_date) OVER () AS is_current
FROM sequence_actions_history
WHERE updated_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY action_id
    ORDER BY
        updated_date DESC,
        status DESC NULLS LAST,
        trigger_type DESC NULLS LAST,
        created_at DESC NULLS LAST,
        action_type DESC NULLS LAST,
        lead_id DESC NULLS LAST,
        sequence_id DESC NULLS LAST
)
