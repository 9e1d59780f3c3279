WITH cells (table_name, column_name, value_text) AS (
    SELECT 'counter_sites', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM counter_sites)
    UNPIVOT (value FOR name IN (
        street, canton, measuring_point, site_status, number_of_lanes, type_measuring_point
    ))
    UNION ALL
    SELECT 'status_log', name, value
    FROM status_log UNPIVOT (value FOR name IN (evse_status, operator_id))
), counted AS (
    SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY table_name, column_name ORDER BY n_rows DESC, value_text
))::INT AS frequency_rank
FROM counted
