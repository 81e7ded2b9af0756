-- The unbroken runs of snapshots in which an account owns a sequence.
WITH dates AS (
    SELECT DISTINCT updated_date AS day FROM outreach_sequences WHERE updated_date IS NOT NULL
),
pairs AS (
    SELECT uuid, twitter_oauth_id, list(DISTINCT updated_date) AS days
    FROM outreach_sequences
    WHERE uuid IS NOT NULL AND updated_date IS NOT NULL
    GROUP BY ALL
),
sightings AS (
    SELECT
        *,
        (SELECT min(day) FROM dates WHERE day > seen AND NOT list_contains(days, day)) AS valid_to
    FROM (SELECT *, unnest(days) AS seen FROM pairs)
)
SELECT uuid, twitter_oauth_id, min(seen) AS valid_from, valid_to, count(*) AS snapshots
FROM sightings
GROUP BY ALL
