SELECT evse_id, date, rule, day_cars, day_occupancy, day_kwh
FROM fact_occupancy_day
CROSS JOIN (VALUES ('kwh'), ('cars')) AS rules (rule)
WHERE CASE rule WHEN 'kwh' THEN round(day_kwh, 6) > 1500 ELSE day_cars > 10 END
