SELECT 'before' AS stage, canton_abbreviation, * EXCLUDE (canton_abbreviation) FROM canton_totals
UNION ALL
SELECT 'after', canton_abbreviation, * EXCLUDE (canton_abbreviation) FROM (
    WITH status_log AS (SELECT * FROM extended_log),
         evse_register AS (SELECT * FROM load_evse_register)
    SELECT * FROM {canton_totals}
)
