WITH loads AS (
    SELECT canton_abbreviation, date, sampled_at AS peak_at,
           sum(coalesce(power, 0))::BIGINT AS peak_kw, count(*) AS n_charging
    FROM (SELECT DISTINCT evse_id, date, sampled_at FROM samples WHERE occupied)
    JOIN placed_evses USING (evse_id)
    GROUP BY ALL
)
SELECT *
FROM loads
QUALIFY row_number() OVER (PARTITION BY canton_abbreviation, date
    ORDER BY peak_kw DESC, peak_at) = 1
