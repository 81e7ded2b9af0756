-- Every reply with its enrolment's sends of the 168 hours before it.
SELECT DISTINCT
    leadid,
    s.activity_id AS send_id,
    s.createdat AS sent_at,
    r.activity_id AS reply_id,
    r.createdat AS replied_at
FROM campaign_activities AS s
JOIN campaign_activities AS r USING (leadid)
WHERE s.type = 'emailsSent'
    AND r.type = 'emailsReplied'
    AND r.createdat BETWEEN s.createdat AND s.createdat + INTERVAL 168 HOUR
