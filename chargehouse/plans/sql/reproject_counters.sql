WITH offsets AS (
    SELECT *, (coordinate_east - 2600000e0) / 1e6 AS y, (coordinate_nord - 1200000e0) / 1e6 AS x
    FROM counter_sites
), angles AS (
    SELECT *,
           2.6779094 + 4.728982 * y + 0.791484 * y * x + 0.1306 * y * x ^ 2 - 0.0436 * y ^ 3 AS lon,
           16.9023892 + 3.238272 * x - 0.270978 * y ^ 2 - 0.002528 * x ^ 2
               - 0.0447 * y ^ 2 * x - 0.0140 * x ^ 3 AS lat
    FROM offsets
)
SELECT nr, coordinate_east, coordinate_nord,
       round_even(lon * 100 / 36, 6) AS longitude, round_even(lat * 100 / 36, 6) AS latitude
FROM angles
