"""Reproduce previously published figures, bugs included, only to reconcile them with current ones.

1. Samples were not partitioned by EVSE. An EVSE whose first sample is occupied lost that arrival
   if the last sample of the preceding EVSE in sort order was also occupied.
2. Cars and minutes were joined on EVSE alone, so each date with arrivals was duplicated for every
   date with occupied minutes (join fan-out).
3. An EVSE whose postal code spans two cantons was counted in both.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from chargehouse.columns import CANTON
from chargehouse.functions.numbers import sum_or_zero, whole_even
from chargehouse.operators import sessions
from chargehouse.operators.ordering import with_global_row_number
from chargehouse.storage.scratch import checkpoint


def compute_usage_with_legacy_cars(status_log_df: DataFrame) -> DataFrame:
    """Compute the correct daily usage and add `legacy_cars`, the car count with bug 1 applied."""
    summaries_df = checkpoint(
        sessions.summarize_slices(sessions.slice_samples(status_log_df))
    )
    ranked_evses_df = with_global_row_number(
        sessions.combine_summaries(summaries_df, ["evse_id"]), "place", ["evse_id"]
    )
    after_occupied_df = ranked_evses_df.filter("closes_occupied").select(
        (col("place") + 1).alias("place")
    )
    undercounted_df = ranked_evses_df.filter("opens_occupied").join(
        after_occupied_df, "place", "left_semi"
    )

    is_first_day = col("date") == F.min("date").over(Window.partitionBy("evse_id"))
    missed_arrivals = (is_first_day & col("place").isNotNull()).cast("int")
    return (
        sessions.compute_daily_usage(summaries_df)
        .join(undercounted_df.select("evse_id", "place"), "evse_id", "left")
        .withColumn("legacy_cars", col("day_cars") - missed_arrivals)
        .drop("place")
    )


def apply_legacy_duplication(fact_df: DataFrame) -> DataFrame:
    """Apply bug 2 to a daily fact with `legacy_cars`.

    The join fan-out is intentional, as it is the result being reproduced. It is bounded by the
    number of dates, not the number of samples.
    """
    arrivals_df = fact_df.filter(col("legacy_cars") > 0).select(
        "evse_id", "date", col("legacy_cars").alias("day_cars")
    )
    minutes_df = fact_df.select(
        "evse_id", col("date").alias("occupied_date"), "day_occupancy", "day_kwh"
    )
    joined_df = arrivals_df.join(minutes_df, "evse_id")
    return joined_df.select(
        "evse_id", "date", "occupied_date", "day_cars", "day_occupancy", "day_kwh"
    )


def compare_canton_totals(
    fact_df: DataFrame, evses_df: DataFrame, postal_pairs_df: DataFrame
) -> DataFrame:
    """Return each canton's correct totals, its totals with all three bugs, and the kWh ratio.

    `fact_df` is a daily fact with `legacy_cars`. The fan-out only multiplies an EVSE's totals, so
    the duplicate rows are never materialised.
    """
    arrival_days = count_if(col("legacy_cars") > 0)
    occupied_days = count("*")
    evse_totals_df = fact_df.groupBy("evse_id").agg(
        F.sum("day_occupancy").alias("sum_occupancy"),
        F.sum("day_kwh").alias("sum_kwh"),
        F.sum("day_cars").alias("sum_cars"),
        (F.sum("day_occupancy") * arrival_days).alias("legacy_occupancy"),
        (F.sum("day_kwh") * arrival_days).alias("legacy_kwh"),
        (F.sum("legacy_cars") * occupied_days).alias("legacy_cars"),
    )
    assigned_cantons_df = evses_df.select(
        "evse_id", "postal_code", col(CANTON).alias("home")
    )
    joined_df = evse_totals_df.join(assigned_cantons_df, "evse_id", "left").join(
        postal_pairs_df, "postal_code", "left"
    )
    is_assigned_canton = col(CANTON).eqNullSafe(col("home"))
    assigned_canton_totals = {
        name: when(is_assigned_canton, col(name))
        for name in ("sum_occupancy", "sum_kwh", "sum_cars")
    }
    return (
        joined_df.withColumns(assigned_canton_totals)
        .groupBy(CANTON)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in evse_totals_df.drop("evse_id").columns
            )
        )
        .withColumns(
            {name: whole_even(col(name)) for name in ("sum_kwh", "legacy_kwh")}
        )
        .withColumn("kwh_inflation", try_divide("legacy_kwh", "sum_kwh"))
    )
