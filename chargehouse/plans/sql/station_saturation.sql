WITH states AS (
    SELECT * FROM samples QUALIFY seq = max(seq) OVER (PARTITION BY evse_id, stamp)
), polls AS (
    SELECT charging_station_id, stamp, count(*) AS reporting, count(*) FILTER (occupied) AS busy
    FROM states
    JOIN dim_evses USING (evse_id)
    GROUP BY ALL
), sizes AS (
    SELECT charging_station_id, count(*) AS n_evses FROM dim_evses GROUP BY ALL
)
SELECT charging_station_id, n_evses, count(*) AS n_polls, max(busy) AS peak_occupied,
       count(*) FILTER (busy = reporting) AS full_polls, full_polls / n_polls AS full_share
FROM polls
JOIN sizes USING (charging_station_id)
GROUP BY charging_station_id, n_evses
