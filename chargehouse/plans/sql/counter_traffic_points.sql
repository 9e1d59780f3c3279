SELECT nr_measuring_point, annual_average, point_name, road, canton_abbreviation,
       coordinate_east, coordinate_nord
FROM fact_traffic
LEFT JOIN dim_measuring_points USING (nr_measuring_point)
WHERE nr_measuring_point IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nr_measuring_point ORDER BY nr) = 1
