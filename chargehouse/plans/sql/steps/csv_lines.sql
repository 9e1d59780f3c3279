-- The data lines of all CSV extracts that are no wider than their header, as texts and as integers.
WITH files AS (
    SELECT file_name, dataset, string_split(ltrim(body, chr(65279)), chr(10)) AS lines
    FROM csv_files
), numbered AS (
    SELECT file_name, dataset,
           rtrim(unnest(lines), chr(13)) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
), split AS (
    SELECT file_name, dataset, line_no, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1)
    ] AS fields
    FROM numbered
    WHERE line <> ''
), headed AS (
    SELECT *, first(fields) OVER file AS header, row_number() OVER file AS place
    FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
)
SELECT file_name, dataset, header, fields,
       [if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), try_cast(f AS BIGINT), NULL) FOR f IN fields]
           AS numbers,
       row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) - 1 AS row_index
FROM headed
WHERE place > 1 AND len(fields) <= len(header)
