SELECT evse_id, operator_id, evse_status, sampled_at AS last_seen_at,
       max(sampled_at) FILTER (occupied) OVER (PARTITION BY evse_id) AS last_occupied_at
FROM samples
QUALIFY row_number() OVER (PARTITION BY evse_id ORDER BY sampled_at DESC, seq DESC) = 1
