-- The seven numbers and the message lines for 2024-08-14.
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
campaigns AS (
    SELECT
        count(*) FILTER (type = 'emailsSent') AS emails_sent,
        count(*) FILTER (type = 'emailsReplied') AS replies,
        count(DISTINCT email) FILTER (is_first) AS new_leads,
        count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
        count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent
    FROM flagged
    WHERE tracked AND CAST(createdat AS DATE) BETWEEN DATE '2024-08-11' AND DATE '2024-08-17'
),
x AS (
    SELECT
        count(DISTINCT lead_id) FILTER (action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')
            AS unique_x_dms,
        count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED') AS x_responses
    FROM selected
    WHERE updated_date = DATE '2024-08-14'
        AND CAST(created_at AS DATE) BETWEEN DATE '2024-08-11' AND DATE '2024-08-17'
)
SELECT
    emails_sent AS total_emails_sent,
    replies AS total_replies,
    new_leads AS total_unique_leads,
    li_requests_sent AS total_li_requests_sent,
    li_messages_sent AS total_li_messages_sent,
    unique_x_dms AS total_unique_x_dms,
    x_responses AS total_x_responses,
    concat_ws(
        chr(10),
        '- Total Emails Sent: ' || emails_sent,
        '- Total Replies: ' || replies,
        '- Total Unique Leads: ' || new_leads,
        '- Total LI Requests Sent: ' || li_requests_sent,
        '- Total LI Messages Sent: ' || li_messages_sent,
        '- Total Unique X DMs: ' || unique_x_dms,
        '- Total X Responses: ' || x_responses
    ) AS message
FROM campaigns POSITIONAL JOIN x
