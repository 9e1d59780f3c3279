-- Samples with their neighbours in the EVSE's history.
SELECT *,
       lag(evse_status) OVER history AS previous_status,
       lead(evse_status) OVER history AS next_status,
       occupied AND lag(evse_status) OVER history IS DISTINCT FROM 'Occupied' AS is_start
FROM samples
WINDOW history AS (PARTITION BY evse_id ORDER BY sampled_at, seq)
