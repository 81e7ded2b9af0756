-- The earliest send of every address.
SELECT DISTINCT ON (email) email, createdat AS first_email_sent
FROM campaign_activities
WHERE type = 'emailsSent'
ORDER BY email, createdat NULLS LAST
