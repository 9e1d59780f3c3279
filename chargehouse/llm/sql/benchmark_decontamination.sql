WITH both_tables AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM both_tables
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM items
), document_windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS place,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items)
    WHERE doc_id IS NOT NULL
), covered AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
