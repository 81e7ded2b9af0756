-- The words of each document that lie in a ten-word run of a benchmark item, or in a shorter item.
WITH texts AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
placed AS (
    SELECT
        is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM (SELECT DISTINCT * FROM texts)
),
widths AS (
    SELECT DISTINCT least(size, 10) AS width FROM placed WHERE is_item
),
runs AS (
    SELECT
        *,
        string_agg(word, ' ') OVER (
            PARTITION BY is_item, id, width ORDER BY place
            ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
        ) AS run
    FROM placed
    JOIN widths ON NOT is_item OR width = least(size, 10)
    QUALIFY place + width - 1 <= size
),
hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM runs AS doc
    JOIN runs AS item USING (run)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(array_to_string(list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))), ','))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
