"""Plans that report on charger usage and energy directly from the lake.

If `warehouse_dir` is given, plans that accept it read the warehouse tables instead, which avoids
recomputing the daily fact table from all samples.
"""

from pyspark.sql import DataFrame, SparkSession

from chargehouse.lake.reader import Lake
from chargehouse.lake.tables import POWER_PLANTS
from chargehouse.operators import sessions
from chargehouse.plans.workspace import open_lake_mart, open_mart
from chargehouse.reports import activity, energy, usage
from chargehouse.warehouse import dimensions, occupancy
from chargehouse.warehouse.marts import Mart


def station_daily_averages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each station's average daily minutes, energy and car count, with its location."""
    mart = open_mart(spark, data_dir, warehouse_dir)
    return usage.station_daily_averages(mart.daily_fact, mart.evses, mart.locations)


def station_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each station's total minutes, energy and car count, with its location."""
    mart = open_mart(spark, data_dir, warehouse_dir)
    return usage.station_totals(mart.daily_fact, mart.evses, mart.locations)


def station_daily_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return minutes, energy and car count per station and day."""
    mart = open_mart(spark, data_dir, warehouse_dir)
    return usage.station_daily_totals(mart.daily_fact, mart.evses, mart.locations)


def canton_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return total charger usage per canton over the whole period."""
    mart = open_mart(spark, data_dir, warehouse_dir)
    return usage.compute_canton_totals(mart.daily_fact, mart.evses)


def region_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return total charger usage per region over the whole period."""
    mart = open_mart(spark, data_dir, warehouse_dir)
    return usage.compute_region_totals(mart.daily_fact, mart.evses)


def region_capacity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return renewable and total generating capacity per region."""
    return energy.compute_region_capacity(
        open_mart(spark, data_dir, warehouse_dir).plants
    )


def canton_charging_shares(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each canton's charging energy as a percentage of its monthly renewable production."""
    return _compute_canton_shares(open_mart(spark, data_dir, warehouse_dir))


def region_charging_shares(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return charging energy relative to monthly renewable production per region."""
    return energy.compute_region_charging_shares(
        _compute_canton_shares(open_mart(spark, data_dir, warehouse_dir))
    )


def fleet_need_shares(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each canton's EV fleet energy demand as a percentage of its renewable production."""
    mart = open_mart(spark, data_dir, warehouse_dir)
    return energy.compute_fleet_demand_shares(_compute_canton_shares(mart), mart.cars)


def chargers_per_electric_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each canton's stations, charging points and power with its EV fleet size."""
    mart = open_lake_mart(spark, data_dir)
    return energy.compute_supply_per_car(
        dimensions.build_cantons(spark), mart.evses, mart.cars
    )


def region_chargers_per_electric_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's stations, charging points and power with its EV fleet size."""
    return energy.compute_region_supply_per_car(
        chargers_per_electric_car(spark, data_dir)
    )


def plant_capacity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generating capacity commissioned per year and main category."""
    return energy.compute_capacity_by_year(Lake(spark, data_dir).read(POWER_PLANTS))


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session starts: the samples at which a charging point becomes occupied."""
    return sessions.find_session_starts(
        sessions.slice_samples(open_lake_mart(spark, data_dir).status_log)
    )


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per charging session with its start, end, minutes and energy."""
    mart = open_lake_mart(spark, data_dir)
    return occupancy.build_charging_sessions(mart.status_log, mart.evse_register)


def occupancy_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charger occupancy rate per canton, region and country."""
    mart = open_lake_mart(spark, data_dir)
    return activity.compute_occupancy_by_area(mart.status_log, mart.evses)


def elapsed_occupancy_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elapsed occupied time per charging point and day, regardless of polling interval."""
    return activity.compute_elapsed_occupancy(
        open_lake_mart(spark, data_dir).status_log
    )


def hourly_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charger occupancy per canton, weekday and hour."""
    mart = open_lake_mart(spark, data_dir)
    return activity.compute_hourly_profile(mart.status_log, mart.evses)


def station_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each station had all its charging points occupied at once."""
    mart = open_lake_mart(spark, data_dir)
    return activity.compute_station_saturation(mart.status_log, mart.evses)


def canton_daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canton's peak concurrent charging load per day, and when it occurred."""
    mart = open_lake_mart(spark, data_dir)
    return activity.compute_daily_peak_load(mart.status_log, mart.evses)


def top_stations_per_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations per canton by energy delivered."""
    mart = open_lake_mart(spark, data_dir)
    return usage.rank_top_stations(mart.daily_fact, mart.evses)


def operator_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's daily share of available, occupied and out-of-service time."""
    return activity.compute_operator_availability(
        open_lake_mart(spark, data_dir).status_log
    )


def station_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per station with 7-day totals and week-over-week change."""
    mart = open_lake_mart(spark, data_dir)
    return usage.compute_rolling_weekly_totals(mart.daily_fact, mart.evses)


def approx_active_evses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active charging points per operator, daily and overall."""
    return activity.active_evses(open_lake_mart(spark, data_dir).status_log)


def approx_daily_kwh_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily energy per charging point for each canton."""
    mart = open_lake_mart(spark, data_dir)
    return usage.estimate_daily_kwh_quantiles(mart.daily_fact, mart.evses)


def _compute_canton_shares(mart: Mart) -> DataFrame:
    return energy.compute_canton_charging_shares(
        usage.compute_canton_totals(mart.daily_fact, mart.evses), mart.plants
    )
