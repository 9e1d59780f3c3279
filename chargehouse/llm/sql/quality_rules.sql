WITH texts AS (
    SELECT doc_id,
        nullif(regexp_extract(lower(trim(source)), '^(?:\w+://)?(?:www\.)?([^/:]*)', 1), '') AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
        unnest([words[i + 1 : i + 3] FOR i IN range(len(words) - 2)]) AS run
    FROM texts
), covered AS (
    SELECT doc_id, unnest(range(place, place + 3)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id
), checked AS (
    SELECT doc_id, host, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 80 * len(lines)
            AS failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS total, count_if(failed) AS failures
    FROM checked WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(failures / total) AS mean, var_pop(failures / total) AS variance,
        avg(1 / total) AS chance
    FROM hosts
), prior AS (
    SELECT mean, (variance / (mean * (1 - mean)) - chance) / (1 - chance) AS correlation,
        CASE WHEN variance > 0 AND chance < 1 AND correlation > 0
            THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM moments
), rates AS (
    SELECT host, (failures + mean * strength) / (total + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND coalesce(host_rate <= 0.5, true) AS kept, host, host_rate
FROM checked LEFT JOIN rates USING (host)
