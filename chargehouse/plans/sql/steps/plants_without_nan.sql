-- The lake's plants with null in place of NaN.
SELECT * REPLACE (
    if(isnan(initial_power), NULL, initial_power) AS initial_power,
    if(isnan(total_power), NULL, total_power) AS total_power
)
FROM power_plants
