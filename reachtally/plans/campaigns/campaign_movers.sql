-- The ten tracked campaigns whose sends rose most, and the ten that fell most, by 2024-08-17.
WITH campaigns AS (
    SELECT
        campaignname,
        count(*) FILTER (CAST(createdat AS DATE) BETWEEN DATE '2024-08-11' AND DATE '2024-08-17')
            AS sent_this_week,
        count(*) FILTER (CAST(createdat AS DATE) BETWEEN DATE '2024-08-04' AND DATE '2024-08-10')
            AS sent_last_week,
        sent_this_week - sent_last_week AS difference
    FROM campaign_activities
    WHERE type = 'emailsSent' AND regexp_matches(campaignname, 'Web[23]')
    GROUP BY campaignname
)
SELECT
    if(difference > 0, 'up', 'down') AS direction,
    CAST(
        row_number() OVER (PARTITION BY direction ORDER BY abs(difference) DESC, campaignname)
        AS INTEGER
    ) AS place,
    *
FROM campaigns
WHERE difference <> 0
QUALIFY place <= 10
