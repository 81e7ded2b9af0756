-- The size and state of both snapshots for 2024-08-13 through 2024-08-22.
WITH runs AS (
    SELECT CAST(day AS DATE) AS run_date
    FROM generate_series(DATE '2024-08-13', DATE '2024-08-22', INTERVAL 1 DAY) AS days(day)
),
ids AS (
    SELECT DISTINCT updated_date, action_id FROM sequence_actions_history
),
sizes AS (
    SELECT
        run_date,
        (SELECT count(*) FROM outreach_sequences WHERE updated_date = run_date) AS sequence_rows,
        (SELECT count(*) FROM sequence_actions_history WHERE updated_date = run_date)
            AS action_rows,
        (SELECT count(*) FROM ids WHERE updated_date = run_date) AS action_ids,
        (SELECT count(DISTINCT action_id) FROM ids WHERE run_date - updated_date IN (0, 1))
            AS ids_of_both_days,
        (SELECT count(*) FROM ids WHERE updated_date = run_date - 1) AS previous_ids
    FROM runs
)
SELECT
    run_date,
    sequence_rows,
    action_rows,
    action_ids,
    ids_of_both_days - action_ids AS lost_ids,
    CASE
        WHEN sequence_rows = 0 OR action_rows = 0 THEN 'missing'
        WHEN 10 * lost_ids > previous_ids THEN 'short'
        WHEN action_rows > action_ids THEN 'repeated'
        ELSE 'ok'
    END AS state
FROM sizes
