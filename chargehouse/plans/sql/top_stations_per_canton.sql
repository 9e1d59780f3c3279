WITH stations AS (
    SELECT canton_abbreviation, charging_station_id, round(sum(day_kwh), 4) AS total_kwh
    FROM placed_facts
    WHERE day_kwh IS NOT NULL AND charging_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT canton_abbreviation,
       (row_number() OVER (canton ORDER BY total_kwh DESC, charging_station_id))::INT
           AS station_rank,
       charging_station_id, total_kwh,
       total_kwh / nullif(sum(total_kwh) OVER canton, 0) AS canton_share
FROM stations
WINDOW canton AS (PARTITION BY canton_abbreviation)
QUALIFY station_rank <= 5
