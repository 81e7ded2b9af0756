-- Each activity's last usable delivery, compared with the log's rows of the same id.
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
delivered AS (
    SELECT DISTINCT ON (activity_id) *
    FROM parsed
    WHERE activity_id IS NOT NULL AND createdat IS NOT NULL
    ORDER BY activity_id, received_at DESC, delivery_id DESC
),
compared AS (
    SELECT
        CAST(received_at AS DATE) AS received_date,
        activity_id IN (SELECT activity_id FROM campaign_activities) AS is_logged,
        EXISTS (
            SELECT 1
            FROM campaign_activities AS a
            WHERE a.activity_id = d.activity_id
                AND a.createdat = d.createdat
                AND a.type IS NOT DISTINCT FROM d.type
                AND a.email IS NOT DISTINCT FROM d.email
                AND a.campaignname IS NOT DISTINCT FROM d.campaignname
        ) AS agrees
    FROM delivered AS d
)
SELECT
    received_date,
    count(*) AS delivered,
    count(*) FILTER (agrees) AS matching,
    count(*) FILTER (is_logged AND NOT agrees) AS differing,
    count(*) FILTER (NOT is_logged) AS missing
FROM compared
GROUP BY received_date
