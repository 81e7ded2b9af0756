-- Each run date's X numbers before and after ids missing between two snapshots are carried over.
WITH runs AS (
    SELECT DATE '2024-08-13' + CAST(step AS INTEGER) AS run_date FROM range(9) AS steps(step)
),
actions AS (
    SELECT *
    FROM runs
    JOIN sequence_actions_history ON updated_date IS NOT NULL
    WINDOW own AS (PARTITION BY run_date, action_id)
    QUALIFY updated_date = max(updated_date) FILTER (updated_date <= run_date) OVER own
        AND max(updated_date) OVER own >= run_date
),
sequences AS (
    SELECT *
    FROM runs
    JOIN outreach_sequences ON uuid IS NOT NULL
    WINDOW own AS (PARTITION BY run_date, uuid)
    QUALIFY updated_date = max(updated_date) FILTER (updated_date <= run_date) OVER own
        AND max(updated_date) OVER own >= run_date
),
selected AS (
    SELECT
        a.run_date,
        lead_id,
        a.updated_date = a.run_date AND s.updated_date = a.run_date AS is_reported,
        action_type = 'SEND_TWITTER_DM' AND a.status = 'SUCCESS' AS is_message,
        trigger_type = 'REPLIED' AS is_response
    FROM actions AS a
    JOIN sequences AS s ON s.run_date = a.run_date AND s.uuid = a.sequence_id
    WHERE twitter_oauth_id IN (411, 522)
        AND CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER)
            = a.run_date - CAST(dayofweek(a.run_date) AS INTEGER)
)
SELECT
    runs.run_date,
    (
        SELECT count(DISTINCT action_id) FROM actions
        WHERE run_date = runs.run_date AND updated_date < run_date
    ) AS actions_filled,
    (
        SELECT count(DISTINCT uuid) FROM sequences
        WHERE run_date = runs.run_date AND updated_date < run_date
    ) AS sequences_filled,
    count(DISTINCT lead_id) FILTER (is_message AND is_reported) AS reported_x_dms,
    count(DISTINCT lead_id) FILTER (is_response AND is_reported) AS reported_x_responses,
    count(DISTINCT lead_id) FILTER (is_message) AS unique_x_dms,
    count(DISTINCT lead_id) FILTER (is_response) AS x_responses
FROM runs
LEFT JOIN selected USING (run_date)
GROUP BY runs.run_date
