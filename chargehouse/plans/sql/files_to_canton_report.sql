WITH status_log AS (SELECT seq, evse_id, evse_status, stamp FROM poll_records),
     evse_register AS (SELECT * FROM load_evse_register),
     zip_codes AS (SELECT * FROM load_postal_csv)
SELECT * FROM {canton_totals}
