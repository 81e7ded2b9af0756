-- Every weekly metric, computed with and without the loads since 2024-08-15.
WITH versions AS (
    SELECT 'before' AS version, * FROM campaign_activities WHERE loaded_at < TIMESTAMP '2024-08-15'
    UNION ALL
    SELECT 'after', * FROM campaign_activities
),
flagged AS (
    SELECT
        *,
        type = 'emailsSent'
            AND createdat
                = min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY version, email)
            AS is_first
    FROM versions
),
weeks AS (
    SELECT
        version,
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS week_ending,
        count(*) FILTER (type = 'emailsSent') AS emails_sent,
        count(*) FILTER (type = 'emailsReplied') AS replies,
        count(DISTINCT email) FILTER (is_first) AS new_leads,
        count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
        count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
    FROM flagged
    WHERE regexp_matches(campaignname, 'Web[23]') AND createdat IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_ending,
    metric,
    coalesce(max(value) FILTER (version = 'before'), 0) AS value_before,
    coalesce(max(value) FILTER (version = 'after'), 0) AS value_after,
    value_before <> value_after AS restated
FROM weeks UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (version, week_ending))))
WHERE value > 0
GROUP BY week_ending, metric
