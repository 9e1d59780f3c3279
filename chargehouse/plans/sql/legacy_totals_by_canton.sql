WITH both_cantons AS (
    SELECT evse_id, pairs.canton_abbreviation
    FROM dim_evses
    JOIN dim_postal_codes home USING (id_postal_code)
    JOIN dim_postal_codes pairs USING (postal_code)
), facts AS (
    SELECT false AS is_legacy, canton_abbreviation, day_occupancy, day_kwh, day_cars
    FROM placed_facts
    UNION ALL
    SELECT true, canton_abbreviation, day_occupancy, day_kwh, day_cars
    FROM fact_occupancy_day_legacy
    LEFT JOIN both_cantons USING (evse_id)
)
SELECT canton_abbreviation,
       sum(if(is_legacy, 0, day_occupancy))::BIGINT AS sum_occupancy,
       round_even(round(sum(if(is_legacy, 0, coalesce(day_kwh, 0))), 6), 0) AS sum_kwh,
       sum(if(is_legacy, 0, day_cars))::BIGINT AS sum_cars,
       sum(if(is_legacy, day_occupancy, 0))::BIGINT AS legacy_occupancy,
       round_even(round(sum(if(is_legacy, coalesce(day_kwh, 0), 0)), 6), 0) AS legacy_kwh,
       sum(if(is_legacy, day_cars, 0))::BIGINT AS legacy_cars,
       legacy_kwh / nullif(sum_kwh, 0) AS kwh_inflation
FROM facts
GROUP BY canton_abbreviation
