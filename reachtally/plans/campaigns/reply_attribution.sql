-- Every reply with the last email sent to its address at or before it.
WITH sends AS (
    SELECT DISTINCT ON (email, createdat) *
    FROM campaign_activities
    WHERE type = 'emailsSent' AND createdat IS NOT NULL
    ORDER BY activity_id DESC, campaignname DESC NULLS LAST, sequencestep DESC NULLS LAST
)
SELECT
    r.activity_id AS reply_id,
    r.email,
    r.createdat AS replied_at,
    s.activity_id AS send_id,
    s.createdat AS sent_at,
    s.campaignname,
    s.sequencestep,
    (epoch_us(r.createdat) - epoch_us(s.createdat)) / 3600e6 AS hours_to_reply
FROM (SELECT * FROM campaign_activities WHERE type = 'emailsReplied') AS r
ASOF LEFT JOIN sends AS s ON r.email = s.email AND r.createdat >= s.createdat
