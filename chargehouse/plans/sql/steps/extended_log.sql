-- The logged status rows, followed by those of the landed polls.
SELECT row_number() OVER (ORDER BY is_landed, place) AS seq, evse_id, evse_status, stamp
FROM (
    SELECT false AS is_landed, seq AS place, evse_id, evse_status, stamp FROM status_log
    UNION ALL
    SELECT true, seq, evse_id, evse_status, stamp FROM poll_records
)
