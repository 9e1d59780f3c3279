WITH stamps AS (
    SELECT evse_id, date, stamp, count(*) AS n, count(DISTINCT evse_status) AS statuses,
           count(*) FILTER (occupied) AS minutes
    FROM samples
    GROUP BY ALL
)
SELECT evse_id, date, count(*) FILTER (n > 1) AS repeated_stamps,
       sum(n - 1)::BIGINT AS surplus_samples, count(*) FILTER (statuses > 1) AS conflicting_stamps,
       (sum(minutes) - count(*) FILTER (minutes > 0))::BIGINT AS surplus_minutes
FROM stamps
GROUP BY evse_id, date
HAVING max(n) > 1
