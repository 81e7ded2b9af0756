-- The normalised addresses that were mailed after they first unsubscribed.
WITH addressed AS (
    SELECT
        *,
        lower(trim(email, ' ')) AS address,
        min(createdat) FILTER (type = 'emailsUnsubscribed') OVER (PARTITION BY address)
            AS opted_out_at
    FROM campaign_activities
)
SELECT
    address,
    opted_out_at,
    count(DISTINCT activity_id) AS later_sends,
    count(DISTINCT campaignname) AS campaigns,
    max(createdat) AS last_sent_at
FROM addressed
WHERE address <> '' AND type = 'emailsSent' AND createdat > opted_out_at
GROUP BY ALL
