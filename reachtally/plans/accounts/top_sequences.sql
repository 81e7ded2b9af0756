-- Each account's three sequences with the most responding leads on 2024-08-21.
WITH owned AS (
    SELECT s.twitter_oauth_id, a.*
    FROM sequence_actions_history AS a
    JOIN outreach_sequences AS s ON s.uuid = a.sequence_id AND s.updated_date = a.updated_date
    WHERE a.updated_date = DATE '2024-08-21' AND s.twitter_oauth_id IS NOT NULL
),
counted AS (
    SELECT
        twitter_oauth_id,
        sequence_id,
        count(DISTINCT lead_id) FILTER (action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')
            AS unique_x_dms,
        count(DISTINCT lead_id) FILTER (trigger_type = 'REPLIED') AS x_responses
    FROM owned
    GROUP BY ALL
)
SELECT
    twitter_oauth_id,
    CAST(
        row_number() OVER (
            PARTITION BY twitter_oauth_id ORDER BY x_responses DESC, unique_x_dms, sequence_id
        ) AS INTEGER
    ) AS place,
    sequence_id,
    x_responses,
    unique_x_dms,
    x_responses / nullif(unique_x_dms, 0) AS response_rate
FROM counted
WHERE x_responses > 0
QUALIFY place <= 3
