"""Charger usage reports: occupied minutes, energy and cars per station, canton and region.

Facts are aggregated per EVSE before they are joined to a dimension. Facts for EVSEs missing from
the dimension are kept under a null key, so every report reconciles with the fact table's totals.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    lag,
    lit,
    percentile_approx,
    row_number,
    sequence,
    try_divide,
    when,
)

from chargehouse.columns import CANTON, STATION_ID
from chargehouse.functions.lookups import region_of
from chargehouse.functions.numbers import round_float_noise, whole, whole_even
from chargehouse.operators.frames import sum_columns
from chargehouse.storage.scratch import checkpoint

MEASURES = ("occupancy", "kwh", "cars")
DAYS_PER_WEEK = 7

_FACT_COLS = [f"day_{measure}" for measure in MEASURES]


def station_daily_averages(
    fact: DataFrame, evses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute each station's daily average as the sum of its EVSEs' means over their active days."""
    totals = (
        _aggregate_per_evse(fact, evses, avg)
        .groupBy(STATION_ID)
        .agg(*sum_columns(*_FACT_COLS))
    )
    report = totals.select(
        whole(col("day_occupancy")).alias("avg_occupancy"),
        whole_even(col("day_kwh")).alias("avg_kwh"),
        whole(col("day_cars")).alias("avg_cars"),
        *_per_car_ratios(),
        STATION_ID,
    )
    return _with_coordinates(report, locations).orderBy(desc_nulls_first("avg_kwh"))


def station_totals(
    fact: DataFrame, evses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute total usage per station, sorted by energy in descending order."""
    return _sort_by_energy_desc(
        _with_coordinates(
            _aggregate_totals(_aggregate_per_evse(fact, evses), STATION_ID), locations
        )
    )


def station_daily_totals(
    fact: DataFrame, evses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute daily usage per station, sorted by station and date."""
    totals = _aggregate_totals(fact.join(evses, "evse_id", "left"), STATION_ID, "date")
    report = totals.select("date", *totals.drop("date").columns)
    return _with_coordinates(report, locations).orderBy(
        asc_nulls_last(STATION_ID), "date"
    )


def compute_canton_totals(fact: DataFrame, evses: DataFrame) -> DataFrame:
    """Compute total usage per canton, sorted by energy in descending order."""
    return _sort_by_energy_desc(
        _aggregate_totals(_aggregate_per_evse(fact, evses), CANTON)
    )


def compute_region_totals(fact: DataFrame, evses: DataFrame) -> DataFrame:
    """Compute total usage per region from the facts rather than from rounded canton totals."""
    evse_totals = _aggregate_per_evse(fact, evses).withColumn(
        "region_name", region_of(col(CANTON))
    )
    return _sort_by_energy_desc(_aggregate_totals(evse_totals, "region_name"))


def rank_top_stations(fact: DataFrame, evses: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each canton's `top_n` stations by energy, with their share of the canton's total.

    A station with EVSEs in two cantons is ranked in both.
    """
    station_energy = (
        _aggregate_per_evse(fact, evses)
        .dropna(subset=[STATION_ID, "day_kwh"])
        .groupBy(CANTON, STATION_ID)
        .agg(F.round(round_float_noise(F.sum("day_kwh"), 8), 4).alias("total_kwh"))
    )
    # Spark applies the `row_number` limit before the shuffle, so large cantons do not cause skew.
    rank_window = Window.partitionBy(CANTON).orderBy(desc("total_kwh"), STATION_ID)
    ranked = station_energy.withColumn("station_rank", row_number().over(rank_window))
    canton_energy = station_energy.groupBy(CANTON).agg(
        F.sum("total_kwh").alias("canton_kwh")
    )
    return (
        ranked.filter(col("station_rank") <= top_n)
        .join(canton_energy, CANTON)
        .select(
            CANTON,
            "station_rank",
            STATION_ID,
            "total_kwh",
            try_divide("total_kwh", "canton_kwh").alias("canton_share"),
        )
    )


def compute_rolling_weekly_totals(fact: DataFrame, evses: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per station with 7-day totals and week-over-week change."""
    station_facts = fact.join(evses.dropna(subset=[STATION_ID]), "evse_id")
    daily_totals = checkpoint(
        station_facts.groupBy(STATION_ID, "date").agg(
            *sum_columns("day_occupancy", "day_cars")
        )
    )
    date_bounds = daily_totals.agg(F.min("date"), F.max("date")).first()
    start_date, end_date = (lit(day).cast("date") for day in date_bounds)
    stations = daily_totals.select(STATION_ID).distinct()
    date_spine = stations.withColumn("date", explode(sequence(start_date, end_date)))

    station_window = Window.partitionBy(STATION_ID).orderBy("date")
    week_window = station_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    is_full_week = datediff("date", start_date) >= DAYS_PER_WEEK - 1
    previous_week_occupancy = lag("week_occupancy", DAYS_PER_WEEK).over(station_window)
    return (
        date_spine.join(daily_totals, [STATION_ID, "date"], "left")
        .fillna(0)
        .withColumn(
            "week_occupancy",
            when(is_full_week, F.sum("day_occupancy").over(week_window)),
        )
        .withColumn(
            "week_cars", when(is_full_week, F.sum("day_cars").over(week_window))
        )
        .withColumn("week_change", col("week_occupancy") - previous_week_occupancy)
        .drop("day_cars")
    )


def estimate_daily_kwh_quantiles(
    fact: DataFrame, evses: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 of `day_kwh` per canton, with a rank error of 1 / `accuracy`."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("day_kwh", list(quantiles.values()), accuracy)
    return (
        fact.dropna(subset=["day_kwh"])
        .join(evses, "evse_id", "left")
        .groupBy(CANTON)
        .agg(
            count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _aggregate_per_evse(
    fact: DataFrame, evses: DataFrame, agg_func: Callable[[str], Column] = F.sum
) -> DataFrame:
    aggregated = fact.groupBy("evse_id").agg(
        *(agg_func(name).alias(name) for name in _FACT_COLS)
    )
    return aggregated.join(evses, "evse_id", "left")


def _aggregate_totals(facts: DataFrame, *group_cols: str) -> DataFrame:
    return (
        facts.groupBy(*group_cols)
        .agg(*sum_columns(*_FACT_COLS))
        .select(
            col("day_occupancy").alias("sum_occupancy"),
            whole_even(col("day_kwh")).alias("sum_kwh"),
            col("day_cars").alias("sum_cars"),
            *_per_car_ratios(),
            *group_cols,
        )
    )


def _per_car_ratios() -> list[Column]:
    """Return per-car ratios computed from the unrounded totals.

    They are null when the car count is zero, for example on the second day of a charging session.
    """
    return [
        whole(try_divide("day_occupancy", "day_cars")).alias("avg_occupancy_per_car"),
        whole_even(try_divide("day_kwh", "day_cars")).alias("avg_kwh_per_car"),
    ]


def _with_coordinates(report: DataFrame, locations: DataFrame) -> DataFrame:
    return report.join(locations, STATION_ID, "left").select(
        *report.columns,
        col("coordinate_nord").alias("latitude"),
        col("coordinate_east").alias("longitude"),
    )


def _sort_by_energy_desc(report: DataFrame) -> DataFrame:
    return report.orderBy(desc_nulls_first("sum_kwh"))
