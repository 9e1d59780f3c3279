-- Arrivals and occupied minutes of every EVSE on each day of use.
SELECT evse_id, date, count(*) FILTER (is_start) AS day_cars, count(*) AS day_occupancy
FROM ordered_samples
WHERE occupied
GROUP BY ALL
