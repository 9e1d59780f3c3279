WITH versions AS (
    SELECT DISTINCT nr AS nr_measuring_point, measuring_point AS point_name, site_status AS status,
           type_measuring_point AS type_point, street AS road, canton AS canton_abbreviation,
           coordinate_east, coordinate_nord
    FROM counter_sites
    WHERE nr IS NOT NULL AND type_measuring_point IS DISTINCT FROM 'nur Online'
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY nr_measuring_point) = 1
