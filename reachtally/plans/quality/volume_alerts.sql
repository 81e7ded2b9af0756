-- Each day's counts against the same weekday of the four weeks before.
WITH counts AS (
    SELECT CAST(createdat AS DATE) AS day, type, count(*) AS n
    FROM campaign_activities
    WHERE regexp_matches(campaignname, 'Web[23]')
    GROUP BY ALL
),
expected AS (
    SELECT
        CAST(day AS DATE) AS activity_date,
        unnest(['emailsSent', 'emailsReplied', 'linkedinSent', 'linkedinInviteDone']) AS type
    FROM generate_series(DATE '2024-03-31', DATE '2024-08-21', INTERVAL 1 DAY) AS days(day)
),
compared AS (
    SELECT
        activity_date,
        type,
        coalesce(max(n) FILTER (day = activity_date), 0) AS activities,
        coalesce(sum(n) FILTER (activity_date - day IN (7, 14, 21, 28)), 0) / 4 AS baseline
    FROM expected
    LEFT JOIN counts USING (type)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN activities < baseline / 2 THEN 'low'
        WHEN activities > baseline * 2 THEN 'high'
        ELSE 'none'
    END AS alert
FROM compared
