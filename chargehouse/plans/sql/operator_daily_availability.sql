SELECT operator_id, date, count(DISTINCT evse_id) AS n_evses, count(*) AS n_samples,
       count(*) FILTER (evse_status = 'Available') AS n_available,
       count(*) FILTER (occupied) AS n_occupied,
       count(*) FILTER (evse_status = 'OutOfService') AS n_out_of_service,
       n_samples - n_available - n_occupied - n_out_of_service AS n_other,
       (n_available + n_occupied) / n_samples AS working_share
FROM samples
GROUP BY operator_id, date
