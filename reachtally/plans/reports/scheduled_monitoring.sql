-- The seven numbers of every report due from 2024-08-13 through 2024-08-21.
WITH flagged AS (
    SELECT
        *,
        regexp_matches(campaignname, 'Web[23]') AS tracked,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
),
selected AS (
    SELECT *
    FROM sequence_actions_history AS a
    WHERE EXISTS (
        SELECT 1
        FROM outreach_sequences AS s
        WHERE s.uuid = a.sequence_id
            AND s.updated_date = a.updated_date
            AND s.twitter_oauth_id IN (411, 522)
    )
),
runs AS (
    SELECT
        CAST(day AS DATE) AS run_date,
        CAST(day AS DATE) + CAST(6 - dayofweek(day) AS INTEGER) AS saturday
    FROM generate_series(DATE '2024-08-13', DATE '2024-08-21', INTERVAL 1 DAY) AS days(day)
),
campaigns AS (
    SELECT
        run_date,
        count(*) FILTER (type = 'emailsSent') AS emails_sent,
        count(*) FILTER (type = 'emailsReplied') AS replies,
        count(DISTINCT email) FILTER (is_first) AS new_leads,
        count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
        count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
    FROM runs
    LEFT JOIN (SELECT * FROM flagged WHERE tracked)
        ON CAST(createdat AS DATE) BETWEEN saturday - 6 AND saturday
    GROUP BY run_date
),
x AS (
    SELECT
        run_date,
        count(DISTINCT lead_id) FILTER (action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')
            AS unique_x_dms,
        count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED') AS x_responses
    FROM runs
    LEFT JOIN selected
        ON updated_date = run_date AND CAST(created_at AS DATE) BETWEEN saturday - 6 AND saturday
    GROUP BY run_date
),
due AS (
    SELECT run_date, 'daily' AS report FROM runs
    UNION ALL
    SELECT run_date, 'weekly' FROM runs WHERE dayname(run_date) = 'Monday'
)
SELECT * FROM due JOIN campaigns USING (run_date) JOIN x USING (run_date)
