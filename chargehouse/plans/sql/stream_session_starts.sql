WITH on_time AS (
    SELECT *
    FROM samples
    QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY evse_id ORDER BY seq)
)
SELECT seq, evse_id, sampled_at AS started_at
FROM on_time
QUALIFY occupied AND NOT lag(occupied, 1, false) OVER (PARTITION BY evse_id ORDER BY seq)
