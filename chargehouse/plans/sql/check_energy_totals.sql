SELECT total_kw, renewable_kw, renewable_kw / nullif(total_kw, 0) AS renewable_share,
       * EXCLUDE (total_kw, renewable_kw)
FROM (
    SELECT coalesce(sum(total_power), 0) AS total_kw,
           coalesce(sum(total_power) FILTER (id_sub_category IN (1, 3, 6, 8)), 0) AS renewable_kw,
           coalesce(sum(avg_monthly_production_kwh), 0) AS production_kwh
    FROM fact_plants
), (
    SELECT coalesce(sum(day_kwh), 0) AS charging_kwh FROM fact_occupancy_day
), (
    SELECT coalesce(sum(sum_kwh_at_charging_stations), 0) AS canton_charging_kwh,
           coalesce(sum(renewable_power_kwh), 0) AS canton_production_kwh
    FROM canton_charging_shares
), (
    SELECT coalesce(sum(sum_kwh_at_charging_stations), 0) AS region_charging_kwh,
           coalesce(sum(renewable_power_kwh), 0) AS region_production_kwh
    FROM region_charging_shares
)
