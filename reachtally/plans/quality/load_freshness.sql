-- The loads of the UTC day before each run date from 2024-08-13 through 2024-08-22.
WITH runs AS (
    SELECT CAST(day AS DATE) AS run_date
    FROM generate_series(DATE '2024-08-13', DATE '2024-08-22', INTERVAL 1 DAY) AS days(day)
),
loads AS (
    SELECT
        run_date,
        date_diff('minute', run_date - INTERVAL 1 DAY, loaded_at) AS minute,
        minute - lag(minute, 1, 0) OVER (PARTITION BY run_date ORDER BY minute) AS gap
    FROM runs
    LEFT JOIN campaign_activities ON CAST(loaded_at AS DATE) = run_date - 1
)
SELECT
    run_date,
    count(minute) AS rows_loaded,
    count(DISTINCT minute) AS loads,
    greatest(max(gap), 1440 - coalesce(max(minute), 0)) AS longest_gap_minutes,
    1440 - coalesce(max(minute), 0) AS idle_minutes
FROM loads
GROUP BY run_date
