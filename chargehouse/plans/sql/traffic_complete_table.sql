WITH cells AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS line, COLUMNS(*)::VARCHAR FROM traffic_counts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line))))
), profile AS (
    SELECT column_name, count(value) > 0 AS kept, count(*) - count(value) AS n_nulls
    FROM cells
    GROUP BY column_name
), complete_lines AS (
    SELECT line
    FROM cells
    JOIN profile USING (column_name)
    WHERE kept
    GROUP BY line
    HAVING count(value) = count(*)
)
SELECT *, (SELECT count(*) FROM complete_lines) AS rows_kept FROM profile
