-- The actions whose sequence is absent from their own snapshot.
WITH orphans AS (
    SELECT updated_date, sequence_id, count(*) AS action_rows, count(DISTINCT lead_id) AS leads
    FROM sequence_actions_history AS a
    WHERE updated_date IS NOT NULL
        AND NOT EXISTS (
            SELECT 1
            FROM outreach_sequences AS s
            WHERE s.uuid = a.sequence_id AND s.updated_date = a.updated_date
        )
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT max(s.updated_date)
        FROM outreach_sequences AS s
        WHERE s.uuid = o.sequence_id AND s.updated_date < o.updated_date
    ) AS last_seen
FROM orphans AS o
