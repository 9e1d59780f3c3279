-- Status rows with an EVSE, a status and a stamp that is a real time in exactly the agreed form.
SELECT *, sampled_at::DATE AS date, evse_status = 'Occupied' AS occupied
FROM (SELECT *, try_strptime(stamp, '%Y%m%d-%H%M%S') AS sampled_at FROM status_log)
WHERE evse_id IS NOT NULL
  AND evse_status IS NOT NULL
  AND strftime(sampled_at, '%Y%m%d-%H%M%S') = stamp
