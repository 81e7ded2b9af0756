-- The seven numbers of 2024-08-21 after each id has been replaced by its last usable delivery.
WITH objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM activity_deliveries
),
parsed AS (
    SELECT
        delivery_id,
        received_at,
        body,
        CASE
            WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.id' AS BIGINT)
        END AS activity_id,
        CASE
            WHEN regexp_full_match(
                body ->> '$.createdAt', '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
            )
            THEN TRY_CAST(body ->> '$.createdAt' AS TIMESTAMP)
        END AS createdat,
        if(json_type(body, '$.type') = 'VARCHAR', body ->> '$.type', NULL) AS type,
        if(json_type(body, '$.email') = 'VARCHAR', body ->> '$.email', NULL) AS email,
        if(json_type(body, '$.campaignName') = 'VARCHAR', body ->> '$.campaignName', NULL)
            AS campaignname
    FROM objects
),
winners AS (
    SELECT DISTINCT ON (activity_id) activity_id, createdat, type, email, campaignname
    FROM parsed
    WHERE activity_id IS NOT NULL AND createdat IS NOT NULL
    ORDER BY activity_id, received_at DESC, delivery_id DESC
),
merged AS (
    SELECT * FROM winners
    UNION ALL
    SELECT activity_id, createdat, type, email, campaignname
    FROM campaign_activities
    WHERE activity_id NOT IN (SELECT activity_id FROM winners)
),
kept AS (
    SELECT *, min(createdat) FILTER (type = 'emailsSent') OVER (PARTITION BY email) AS first_sent
    FROM merged
    QUALIFY regexp_matches(campaignname, 'Web[23]')
        AND CAST(createdat AS DATE) BETWEEN DATE '2024-08-18' AND DATE '2024-08-24'
),
x AS (
    SELECT
        count(DISTINCT lead_id) FILTER (action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')
            AS unique_x_dms,
        count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED') AS x_responses
    FROM sequence_actions_history
    WHERE updated_date = DATE '2024-08-21'
        AND CAST(created_at AS DATE) BETWEEN DATE '2024-08-18' AND DATE '2024-08-24'
        AND sequence_id IN (
            SELECT uuid FROM outreach_sequences
            WHERE updated_date = DATE '2024-08-21' AND twitter_oauth_id IN (411, 522)
        )
)
SELECT
    DATE '2024-08-21' AS run_date,
    count(*) FILTER (type = 'emailsSent') AS emails_sent,
    count(*) FILTER (type = 'emailsReplied') AS replies,
    count(DISTINCT email) FILTER (type = 'emailsSent' AND createdat = first_sent) AS new_leads,
    count(*) FILTER (type = 'linkedinSent') AS li_requests_sent,
    count(*) FILTER (type = 'linkedinInviteDone') AS li_messages_sent,
    (SELECT unique_x_dms FROM x) AS unique_x_dms,
    (SELECT x_responses FROM x) AS x_responses
FROM kept
