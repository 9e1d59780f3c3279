WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 34)) AS place,
        unnest([array_to_string(words[i + 1 : i + 35], ' ') FOR i IN range(len(words) - 34)]) AS run
    FROM texts
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, true AS removed
    FROM windows
    WHERE run IN (SELECT run FROM windows GROUP BY run HAVING count(*) > 1)
)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), ''))
        AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
