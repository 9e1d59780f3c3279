WITH status_log AS (SELECT * FROM extended_log)
SELECT rebuilt.*,
       CASE
           WHEN stored.evse_id IS NULL THEN 'inserted'
           WHEN stored.day_cars <> rebuilt.day_cars THEN 'updated'
           WHEN stored.day_occupancy <> rebuilt.day_occupancy THEN 'updated'
           ELSE 'unchanged'
       END AS merge_action
FROM {fact_occupancy_day} rebuilt
LEFT JOIN fact_occupancy_day stored USING (evse_id, date)
