WITH placed AS (
    SELECT evse_id, occupied, unnest(['canton', 'region', 'country']) AS area_level,
           unnest([canton_abbreviation, coalesce(region_name, 'unknown'), 'CH']) AS area
    FROM samples
    JOIN placed_evses USING (evse_id)
)
SELECT area_level, area, count(DISTINCT evse_id) AS n_evses, count(*) AS n_samples,
       count(*) FILTER (occupied) AS n_occupied, n_occupied / n_samples AS occupancy_rate
FROM placed
GROUP BY area_level, area
