WITH neighbours AS (
    SELECT evse_id, lag(sampled_at) OVER (PARTITION BY evse_id ORDER BY sampled_at) AS gap_start,
           sampled_at AS gap_end
    FROM samples
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM neighbours
WHERE gap_seconds > 5400
