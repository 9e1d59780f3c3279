"""Forecast each station's hourly occupancy one week ahead, using the last week as the test set.

The forecast starts from the network-wide rate for that hour of a weekday or weekend day. It adds
station-level seasonal features: the station's mean deviation from that rate overall, by shift, and
by shift and day type. A regression learns the weight of each feature. Features are computed from
earlier days only, for both the training period and the test week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    floor,
    lit,
    unix_date,
    weekday,
    when,
)

from chargehouse.columns import STATION_ID
from chargehouse.functions.stamps import date_of, hour_of_day, hour_start
from chargehouse.models.linear import clamp_rate, fit_ridge
from chargehouse.operators.frames import aggregate_rows, sum_columns
from chargehouse.operators.samples import (
    is_occupied,
    count_samples,
    filter_valid_samples,
)
from chargehouse.operators.skew import estimate_task_count
from chargehouse.operators.slicing import has_hot_key
from chargehouse.storage.scratch import materialize
from chargehouse.storage.table import Table

TEST_DAYS = 7

FORECAST = Table(
    "station_occupancy_forecast",
    """charging_station_id string, hour_start timestamp, actual_rate double, baseline_rate double,
    predicted_rate double""",
)
FORECAST_ERRORS = Table(
    "station_occupancy_forecast_errors",
    "method string, n_hours bigint, mean_squared_error double, mean_absolute_error double",
)

# A shift is a three-hour block of a day. Each feature aggregates the shifts that share its keys.
_SHIFT_KEYS = [STATION_ID, "date", "is_weekend", "shift"]
_SEASONAL_FEATURE_KEYS = {
    "station_habit": [STATION_ID],
    "shift_habit": [STATION_ID, "shift"],
    "day_type_habit": [STATION_ID, "shift", "is_weekend"],
}
# Shrink each feature towards zero by adding this many pseudo-observations with zero deviation.
_PRIOR_HOURS = 5
_RIDGE_PENALTY = 1e-3


def forecast_last_week(status_log: DataFrame, evses: DataFrame) -> DataFrame:
    """Return actual, baseline and predicted rates per station and hour for the last seven days.

    The baseline is the occupancy rate over all earlier samples. Test-week statuses are masked
    before training to prevent data leakage.
    """
    station_hours = materialize(_aggregate_station_hours(status_log, evses))
    last_date = lit(station_hours.agg(F.max("date")).first()[0]).cast("date")
    is_train = datediff(last_date, "date") >= TEST_DAYS
    train_hours = station_hours.filter(is_train)
    baseline = lit(
        train_hours.agg(F.sum("n_occupied") / F.sum("n_samples")).first()[0] or 0.0
    )

    # Safe to broadcast: at most 48 rows (24 hours each for weekdays and weekends).
    network_rates = train_hours.groupBy("is_weekend", "hour").agg(
        avg("actual_rate").alias("network_rate")
    )
    with_network_rate = station_hours.join(
        broadcast(network_rates), ["is_weekend", "hour"], "left"
    )
    deviation = when(is_train, col("actual_rate") - col("network_rate"))
    num_partitions = estimate_task_count(station_hours)
    shifts = materialize(
        _build_seasonal_features(
            with_network_rate.withColumn("deviation", deviation), num_partitions
        )
    )

    training_df = shifts.filter(is_train)
    n_hours = col("n_hours")
    predicted_deviation = fit_ridge(
        training_df,
        list(_SEASONAL_FEATURE_KEYS),
        col("deviations") / n_hours,
        n_hours,
        _RIDGE_PENALTY,
    )
    predicted_rate = clamp_rate(
        coalesce("network_rate", baseline) + coalesce(predicted_deviation, lit(0.0))
    )
    test_hours = with_network_rate.filter(~is_train).repartition(
        num_partitions, *_SHIFT_KEYS
    )
    test_df = test_hours.join(
        shifts.filter(~is_train).repartition(num_partitions, *_SHIFT_KEYS), _SHIFT_KEYS
    )
    return FORECAST.conform(
        test_df.withColumns(
            {"baseline_rate": baseline, "predicted_rate": predicted_rate}
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the MSE and MAE of the forecast and the baseline over the test week."""

    def build_error_metrics(method: str, rate_column: str) -> dict[str, Column | str]:
        error = col(rate_column) - col("actual_rate")
        return {
            "method": method,
            "n_hours": count("*"),
            "mean_squared_error": avg(error**2),
            "mean_absolute_error": avg(F.abs(error)),
        }

    metrics = [
        build_error_metrics("forecast", "predicted_rate"),
        build_error_metrics("baseline", "baseline_rate"),
    ]
    return aggregate_rows(forecast, metrics)


def _count_hourly_samples(status_log: DataFrame) -> DataFrame:
    """Return partial `n_samples` and `n_occupied` counts to be summed per EVSE and clock hour.

    Only hot EVSEs are pre-aggregated, so they contribute few rows to the downstream join. Doing the
    same for the others would make the scan hold nearly one group per sample.
    """
    is_hot = has_hot_key(status_log, "evse_id")
    hour = hour_start(col("sampled_at")).alias("hour_start")
    unaggregated = filter_valid_samples(status_log.filter(~is_hot)).select(
        "evse_id",
        hour,
        lit(1).alias("n_samples"),
        is_occupied().cast("int").alias("n_occupied"),
    )
    return unaggregated.unionByName(count_samples(status_log.filter(is_hot), hour))


def _aggregate_station_hours(status_log: DataFrame, evses: DataFrame) -> DataFrame:
    hour = hour_of_day(col("hour_start"))
    num_partitions = estimate_task_count(status_log)
    evse_stations = (
        evses.select("evse_id", STATION_ID)
        .dropna()
        .repartition(num_partitions, "evse_id")
    )
    return (
        _count_hourly_samples(status_log)
        .repartition(num_partitions, "evse_id")
        .join(evse_stations.hint("shuffle_hash"), "evse_id")
        .repartition(num_partitions, STATION_ID, "hour_start")
        .groupBy(STATION_ID, "hour_start")
        .agg(*sum_columns("n_samples", "n_occupied"))
        .withColumn("date", date_of(col("hour_start")))
        .withColumns(
            {
                "actual_rate": col("n_occupied") / col("n_samples"),
                "is_weekend": weekday("date") >= 5,
                "hour": hour,
                "shift": floor(hour / 3),
            }
        )
    )


def _build_seasonal_features(
    station_hours: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute features per station and shift, each a smoothed mean `deviation` over earlier days."""

    def smoothed_mean_deviation(keys: list[str]) -> Column:
        date_window = Window.partitionBy(*keys).orderBy(unix_date("date"))
        prior_days = date_window.rangeBetween(Window.unboundedPreceding, -1)
        smoothed_mean = F.sum("deviations").over(prior_days) / (
            F.sum("n_hours").over(prior_days) + _PRIOR_HOURS
        )
        return coalesce(smoothed_mean, lit(0.0))

    grouped = station_hours.repartition(num_partitions, STATION_ID).groupBy(
        *_SHIFT_KEYS
    )
    shifts = grouped.agg(
        F.sum("deviation").alias("deviations"), count("deviation").alias("n_hours")
    )
    features = {
        name: smoothed_mean_deviation(keys)
        for name, keys in _SEASONAL_FEATURE_KEYS.items()
    }
    return shifts.withColumns(features)
