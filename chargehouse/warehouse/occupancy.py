"""Core fact tables: sessions, occupied minutes and energy per charging point."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chargehouse.functions.energy import charging_kwh
from chargehouse.functions.numbers import finite
from chargehouse.operators import sessions
from chargehouse.operators.skew import join_skewed

# Charging points that are excluded from the daily fact.
EXCLUDED_EVSES = ("+41*002*152*1",)
# Length of the observation period, used as the denominator for daily averages.
PERIOD_DAYS = 28


def compute_usage_per_day(
    status_log_df: DataFrame, sample_minutes: int = 1
) -> DataFrame:
    """Compute `day_cars` and `day_occupancy` per EVSE, registered or not, and day with usage."""
    summaries_df = sessions.summarize_slices(sessions.slice_samples(status_log_df))
    return sessions.compute_daily_usage(summaries_df, sample_minutes)


def compute_average_daily_usage(
    usage_df: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute each EVSE's average daily cars and minutes over `period_days`, idle days included."""
    return usage_df.groupBy("evse_id").agg(
        (F.sum("day_cars") / period_days).alias("daily_cars"),
        (F.sum("day_occupancy") / period_days).alias("daily_occupancy"),
    )


def get_max_power_per_evse(
    register_df: DataFrame, excluded_evses: Collection[str] = ()
) -> DataFrame:
    """Return the maximum finite `power_kw` per registered EVSE, or null if it has none.

    Energy is computed from this value, not from the integer kW in the EVSE dimension.
    """
    evse_id = col("evse_id")
    filtered_df = register_df.filter(
        evse_id.isNotNull() & ~evse_id.isin(*excluded_evses)
    )
    return filtered_df.groupBy("evse_id").agg(
        F.max(finite(col("power_kw"))).alias("power_kw")
    )


def daily_fact(
    usage_df: DataFrame,
    register_df: DataFrame,
    excluded_evses: Collection[str] = EXCLUDED_EVSES,
) -> DataFrame:
    """Return daily usage with `day_kwh` for registered EVSEs that are not in `excluded_evses`."""
    with_power_df = usage_df.join(
        get_max_power_per_evse(register_df, excluded_evses), "evse_id"
    )
    kwh = charging_kwh(col("day_occupancy"), col("power_kw"))
    return with_power_df.select(*usage_df.columns, kwh.alias("day_kwh"))


def period_fact(
    usage_df: DataFrame, register_df: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return daily averages with `daily_kwh` for the EVSEs whose power is known."""
    averages_df = compute_average_daily_usage(usage_df, period_days)
    with_power_df = averages_df.join(
        get_max_power_per_evse(register_df).dropna(), "evse_id"
    )
    kwh = charging_kwh(col("daily_occupancy"), col("power_kw"))
    return with_power_df.select(*averages_df.columns, kwh.alias("daily_kwh"))


def build_charging_sessions(
    status_log_df: DataFrame, register_df: DataFrame
) -> DataFrame:
    """Return all charging sessions, with `kwh` where the register has the EVSE's power."""
    sessions_df = sessions.build_sessions(sessions.slice_samples(status_log_df))
    with_power_df = join_skewed(
        sessions_df, get_max_power_per_evse(register_df), "evse_id", "left"
    )
    kwh = charging_kwh(col("occupied_minutes"), col("power_kw"))
    return with_power_df.select(*sessions_df.columns, kwh.alias("kwh"))
