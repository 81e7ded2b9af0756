-- Every delivery with its verdict, and its typed values if it is usable.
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
)
SELECT delivery_id, 'ok' AS verdict, activity_id, createdat, type, email, campaignname
FROM parsed
WHERE activity_id IS NOT NULL AND createdat IS NOT NULL
UNION ALL BY NAME
SELECT
    delivery_id,
    CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN activity_id IS NULL THEN 'bad_id'
        ELSE 'bad_time'
    END AS verdict
FROM parsed
WHERE activity_id IS NULL OR createdat IS NULL
