WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS text_no,
        is_item,
        id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), item_windows AS (
    SELECT
        id AS item_id,
        least(len(words), 10) AS size,
        unnest([
            array_to_string(words[start : start + 9], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 9, 1))
        ]) AS passage
    FROM split
    WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT
        text_no,
        unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([
            array_to_string(words[place : place + size - 1], ' ')
            FOR place IN generate_series(1, len(words) - size + 1)
        ]) AS passage
    FROM split
    JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT
        text_no,
        count(DISTINCT word_no) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT text_no, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word_no
        FROM stretches
        JOIN item_windows USING (passage)
    )
    GROUP BY text_no
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split
LEFT JOIN hits USING (text_no)
WHERE NOT is_item
