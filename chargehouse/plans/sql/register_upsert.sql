WITH evse_register AS (SELECT * FROM load_evse_register),
     landed AS (SELECT * FROM {dim_evses})
SELECT landed.*,
       CASE
           WHEN stored.evse_id IS NULL THEN 'inserted'
           WHEN stored IS DISTINCT FROM landed THEN 'updated'
           ELSE 'unchanged'
       END AS merge_action
FROM landed
LEFT JOIN dim_evses stored USING (evse_id)
UNION ALL
SELECT *, 'deleted' FROM dim_evses ANTI JOIN landed USING (evse_id)
