WITH features AS (
    SELECT unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END)
        AS feature
    FROM register_files
    WHERE dataset = 'locations'
)
SELECT feature ->> 'id' AS charging_station_id,
       try_cast(feature ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
       try_cast(feature ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude
FROM features
