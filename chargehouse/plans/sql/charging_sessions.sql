WITH numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY evse_id ORDER BY sampled_at, seq)
        AS session_no
    FROM ordered_samples
    WHERE occupied
)
SELECT evse_id, session_no, min(sampled_at) AS started_at, max(sampled_at) AS last_seen_at,
       count(*) AS occupied_minutes, max(nullif(next_status, 'Occupied')) AS ended_by,
       count(*) / 60 * power_kw AS kwh
FROM numbered
LEFT JOIN rated_power USING (evse_id)
GROUP BY evse_id, session_no, power_kw
