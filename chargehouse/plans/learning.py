"""Plans that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from chargehouse.lake.tables import EVSE_USAGE, POSTAL_AREAS
from chargehouse.models import demand, forecast, segments
from chargehouse.plans.workspace import Workspace, open_lake_mart
from chargehouse.reports.roads import build_traffic_points


def station_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by their daily usage profile."""
    mart = open_lake_mart(spark, data_dir)
    return segments.segment_stations(
        segments.build_usage_profiles(mart.status_log, mart.evses)
    )


def station_occupancy_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast hourly station occupancy for the last week; write the forecast and its errors."""
    mart = open_lake_mart(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    forecast_df = workspace.stored(
        forecast.FORECAST, forecast.forecast_last_week(mart.status_log, mart.evses)
    )
    workspace.warehouse.write(
        forecast.FORECAST_ERRORS, forecast.compute_forecast_errors(forecast_df)
    )
    return forecast_df


def new_site_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank localities by a new charging point's predicted occupancy, and report model skill."""
    mart = open_lake_mart(spark, data_dir)
    return demand.rank_localities(
        demand.aggregate_charging_spots(
            mart.evses, mart.locations, mart.lake.read(EVSE_USAGE)
        ),
        demand.estimate_local_fleets(
            mart.lake.read(POSTAL_AREAS), mart.postal_pairs, mart.cars
        ),
        build_traffic_points(mart.traffic, mart.counters),
    )
