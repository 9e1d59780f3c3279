SELECT canton_abbreviation, isodow(date)::INT AS weekday, hour(sampled_at)::INT AS hour_of_day,
       count(*) AS n_samples, count(*) FILTER (occupied) AS n_occupied,
       n_occupied / n_samples AS occupancy_rate
FROM samples
LEFT JOIN placed_evses USING (evse_id)
GROUP BY canton_abbreviation, weekday, hour_of_day
