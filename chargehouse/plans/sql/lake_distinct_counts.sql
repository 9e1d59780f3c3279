WITH counts AS (
    SELECT 'power_plants' AS table_name, count(*) AS n_rows, count(DISTINCT COLUMNS(
        ['xtf_id', 'canton', 'post_code', 'municipality', 'main_category', 'sub_category']
    ))
    FROM power_plants
    UNION ALL BY NAME
    SELECT 'counter_sites' AS table_name, count(*) AS n_rows,
           count(DISTINCT COLUMNS(['nr', 'canton', 'measuring_point', 'street']))
    FROM counter_sites
    UNION ALL BY NAME
    SELECT 'status_log' AS table_name, count(*) AS n_rows,
           count(DISTINCT COLUMNS(['evse_id', 'stamp']))
    FROM status_log
)
SELECT table_name, column_name, n_rows, n_distinct, n_rows = n_distinct AS is_unique
FROM counts UNPIVOT (n_distinct FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
