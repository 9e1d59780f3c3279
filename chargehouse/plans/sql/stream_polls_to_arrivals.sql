SELECT evse_id, file_name, captured_at AS started_at,
       lag(evse_status) OVER (PARTITION BY evse_id ORDER BY captured_at, seq) AS previous_status
FROM poll_records
WHERE evse_id IS NOT NULL AND evse_status IS NOT NULL
QUALIFY evse_status = 'Occupied' AND previous_status IS DISTINCT FROM 'Occupied'
