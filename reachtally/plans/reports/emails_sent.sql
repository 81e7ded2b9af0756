-- The number for the weeks of 2024-08-14 and 2024-08-19; null for a week without tracked rows.
WITH weeks AS (
    SELECT
        CAST(createdat AS DATE) + CAST(6 - dayofweek(createdat) AS INTEGER) AS saturday,
        count(*) FILTER (type = 'emailsSent') AS number
    FROM campaign_activities
    WHERE regexp_matches(campaignname, 'Web[23]')
    GROUP BY saturday
)
SELECT
    (SELECT number FROM weeks WHERE saturday = DATE '2024-08-17') AS total_emails_sent,
    (SELECT number FROM weeks WHERE saturday = DATE '2024-08-24') AS weekly_emails_sent
