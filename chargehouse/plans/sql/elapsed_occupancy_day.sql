WITH spans AS (
    SELECT evse_id, occupied, date, sampled_at AS since,
           lead(sampled_at) OVER (PARTITION BY evse_id ORDER BY sampled_at, seq) AS until
    FROM samples
    QUALIFY date_diff('second', since, until) <= 5400
), pieces AS (
    SELECT evse_id, occupied, date, date_diff('second', since, least(until, date + 1)) AS seconds
    FROM spans
    UNION ALL
    SELECT evse_id, occupied, date + 1, date_diff('second', date + 1, until) FROM spans
)
SELECT evse_id, date, sum(seconds) / 60 AS observed_minutes,
       sum(if(occupied, seconds, 0)) / 60 AS occupied_minutes,
       occupied_minutes / observed_minutes AS occupancy_rate
FROM pieces
WHERE seconds > 0
GROUP BY evse_id, date
