-- The seven numbers of the two finished weeks before 2024-08-19, one row per number.
WITH flagged AS (
    SELECT
        *,
        type = 'emailsSent'
            AND createdat = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email)
            AS is_first
    FROM campaign_activities
),
selected AS (
    SELECT *
    FROM sequence_actions_history
    WHERE updated_date = DATE '2024-08-19'
        AND sequence_id IN (
            SELECT uuid
            FROM outreach_sequences
            WHERE updated_date = DATE '2024-08-19' AND twitter_oauth_id IN (411, 522)
        )
),
weeks(saturday) AS (VALUES (DATE '2024-08-10'), (DATE '2024-08-17')),
campaigns AS (
    SELECT
        saturday,
        count(*) FILTER (type = 'emailsSent') AS emails_sent,
        count(*) FILTER (type = 'emailsReplied') AS replies,
        count(DISTINCT email) FILTER (is_first) AS new_leads,
        count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
        count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
    FROM weeks
    LEFT JOIN (SELECT * FROM flagged WHERE regexp_matches(campaignname, 'Web[23]'))
        ON CAST(createdat AS DATE) BETWEEN saturday - 6 AND saturday
    GROUP BY saturday
),
x AS (
    SELECT
        saturday,
        count(DISTINCT lead_id) FILTER (action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')
            AS unique_x_dms,
        count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED') AS x_responses
    FROM weeks
    LEFT JOIN selected ON CAST(created_at AS DATE) BETWEEN saturday - 6 AND saturday
    GROUP BY saturday
)
SELECT
    max(saturday) AS week_ending,
    metric,
    arg_max(number, saturday) AS value,
    arg_min(number, saturday) AS week_before,
    (value - week_before) / nullif(week_before, 0) AS relative_change
FROM (SELECT * FROM campaigns JOIN x USING (saturday))
UNPIVOT (number FOR metric IN (COLUMNS(* EXCLUDE (saturday))))
GROUP BY metric
