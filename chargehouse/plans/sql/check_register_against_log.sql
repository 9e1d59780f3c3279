SELECT evse_id, 'unregistered' AS finding, count(*) AS n_samples,
       count(*) FILTER (occupied) AS lost_minutes, 0::BIGINT AS n_register_rows
FROM samples
ANTI JOIN evse_register USING (evse_id)
GROUP BY evse_id
UNION ALL
SELECT evse_id, 'silent', 0, 0, count(*)
FROM evse_register
ANTI JOIN samples USING (evse_id)
WHERE evse_id IS NOT NULL
GROUP BY evse_id
