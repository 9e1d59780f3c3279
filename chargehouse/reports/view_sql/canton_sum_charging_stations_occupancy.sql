SELECT
    sum(day_occupancy) AS sum_occupancy,
    bround(round(sum(day_kwh), 6)) AS sum_kwh,
    sum(day_cars) AS sum_cars,
    round(round(try_divide(sum(day_occupancy), sum(day_cars)), 6)) AS avg_occupancy_per_car,
    bround(round(try_divide(sum(day_kwh), sum(day_cars)), 6)) AS avg_kwh_per_car,
    canton_abbreviation
FROM {database}.evse_occupancy_totals
GROUP BY canton_abbreviation
ORDER BY sum_kwh DESC NULLS FIRST
