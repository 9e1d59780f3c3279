WITH steps AS (
    SELECT evse_id, sampled_at, seq,
           date_diff('second', lag(sampled_at) OVER history, sampled_at) >= 5400 AS opens
    FROM samples
    WHERE evse_status = 'OutOfService'
    WINDOW history AS (PARTITION BY evse_id ORDER BY sampled_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY evse_id ORDER BY sampled_at, seq)
        AS period_no
    FROM steps
)
SELECT evse_id, min(sampled_at) AS first_seen_at, max(sampled_at) AS last_seen_at,
       count(*) AS n_samples
FROM numbered
GROUP BY evse_id, period_no
