-- The activity log after each id has been replaced by its last usable delivery.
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
)
SELECT
    *,
    if(activity_id IN (SELECT activity_id FROM campaign_activities), 'updated', 'inserted')
        AS origin
FROM winners
UNION ALL
SELECT activity_id, createdat, type, email, campaignname, 'kept'
FROM campaign_activities
WHERE activity_id NOT IN (SELECT activity_id FROM winners)
