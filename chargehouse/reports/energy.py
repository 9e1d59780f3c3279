"""Reports comparing charged energy and electric fleet demand with renewable production.

Two unusual definitions are kept because published figures depend on them: a region's percentage is
the sum of its cantons' percentages, and the fleet's annual demand is compared with one month of
production.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    try_divide,
    when,
)

from chargehouse.columns import CANTON
from chargehouse.functions.energy import is_renewable
from chargehouse.functions.lookups import region_of
from chargehouse.functions.numbers import (
    round_float_noise,
    sum_or_zero,
    whole_even,
    without_nan,
)
from chargehouse.operators.frames import sum_columns

# Low and high estimates of an electric car's annual consumption.
KWH_PER_CAR_YEAR = (2000, 2500)

_CHARGED_KWH_COL = "sum_kwh_at_charging_stations"
_RENEWABLE_KWH_COL = "renewable_power_kwh"
_RENEWABLE_PCT_COL = "percentage_renewable_energy"


def compute_region_capacity(plants: DataFrame) -> DataFrame:
    """Compute renewable and total capacity in kW per region, and their ratio.

    Canton totals are rounded to whole kW before summing. Cantons without a renewable plant are
    excluded from both totals.
    """
    renewable_col = "renewable_power_region_kw"
    total_col = "total_power_region_kw"
    renewable_power = when(is_renewable(col("id_sub_category")), col("total_power"))
    canton_capacity = plants.groupBy(CANTON).agg(
        whole_even(F.sum(renewable_power)).alias(renewable_col),
        whole_even(F.sum("total_power")).alias(total_col),
    )
    region_capacity = (
        canton_capacity.dropna(subset=[renewable_col])
        .groupBy(_region_name())
        .agg(*sum_columns(renewable_col, total_col))
    )
    share = try_divide(renewable_col, total_col).alias("share_renewables")
    report = region_capacity.select(renewable_col, total_col, share, "region_name")
    return report.orderBy(asc_nulls_last("region_name"))


def compute_canton_charging_shares(
    canton_usage: DataFrame, plants: DataFrame
) -> DataFrame:
    """Compute each canton's charged energy as a percentage of its monthly renewable production.

    `canton_usage` is the output of `usage.compute_canton_totals`.
    """
    production = (
        plants.filter(is_renewable(col("id_sub_category")))
        .groupBy(CANTON)
        .agg(whole_even(F.sum("avg_monthly_production_kwh")).alias(_RENEWABLE_KWH_COL))
    )
    percentage = F.round(
        _percent(col(_CHARGED_KWH_COL), col(_RENEWABLE_KWH_COL)), 4
    ).alias(_RENEWABLE_PCT_COL)
    return (
        canton_usage.withColumnRenamed("sum_kwh", _CHARGED_KWH_COL)
        .join(production, CANTON, "left")
        .select(_CHARGED_KWH_COL, _RENEWABLE_KWH_COL, percentage, CANTON)
        .orderBy(desc_nulls_first(_RENEWABLE_PCT_COL))
    )


def compute_region_charging_shares(canton_shares: DataFrame) -> DataFrame:
    """Sum the output of `compute_canton_charging_shares` per region, including the percentages."""
    percentage_sum = F.sum(_percent(col(_CHARGED_KWH_COL), col(_RENEWABLE_KWH_COL)))
    return (
        canton_shares.groupBy(_region_name())
        .agg(
            *sum_columns(_CHARGED_KWH_COL, _RENEWABLE_KWH_COL),
            F.round(round_float_noise(percentage_sum, 10), 4).alias(_RENEWABLE_PCT_COL),
        )
        .select(_CHARGED_KWH_COL, _RENEWABLE_KWH_COL, _RENEWABLE_PCT_COL, "region_name")
        .orderBy(desc_nulls_first(_RENEWABLE_PCT_COL))
    )


def compute_fleet_demand_shares(
    canton_shares: DataFrame,
    cars: DataFrame,
    kwh_per_car_year: Sequence[int] = KWH_PER_CAR_YEAR,
    production_months: int = 1,
) -> DataFrame:
    """Compute annual fleet demand as a percentage of renewable production, per canton with charging.

    Pass `production_months=12` to compare annual demand with annual production.
    """
    production = col(_RENEWABLE_KWH_COL) * production_months
    percentages = {
        f"percentage_{kwh}_kwh_per_car_year": F.round(
            _percent(col("sum_ecars") * float(kwh), production), 2
        )
        for kwh in kwh_per_car_year
    }
    return (
        canton_shares.join(compute_canton_fleet_size(cars), CANTON, "left")
        .withColumns(percentages)
        .select("sum_ecars", *percentages, _RENEWABLE_KWH_COL, CANTON)
        .orderBy(desc_nulls_first(list(percentages)[-1]))
    )


def compute_canton_fleet_size(cars: DataFrame) -> DataFrame:
    return cars.groupBy(CANTON).agg(F.sum("count_2021").alias("sum_ecars"))


def compute_supply_per_car(
    cantons: DataFrame, evses: DataFrame, cars: DataFrame
) -> DataFrame:
    """Compare each canton's stations, EVSEs and installed power with its electric fleet size."""
    supply = evses.groupBy(CANTON).agg(
        count_distinct("charging_station_id").alias("n_stations"),
        count("*").alias("n_evses"),
        F.sum("power").alias("installed_kw"),
    )
    return _with_supply_ratios(
        cantons.select(CANTON, "region_name")
        .join(supply, CANTON, "left")
        .join(compute_canton_fleet_size(cars), CANTON, "left")
        .fillna(0)
    )


def compute_region_supply_per_car(canton_supply: DataFrame) -> DataFrame:
    """Sum the totals of `compute_supply_per_car` per region and recompute the ratios."""
    totals = sum_columns("n_stations", "n_evses", "installed_kw", "sum_ecars")
    return _with_supply_ratios(canton_supply.groupBy("region_name").agg(*totals))


def compute_capacity_by_year(power_plants: DataFrame) -> DataFrame:
    """Compute commissioned capacity per main category and year from the lake's power plant table."""
    group_cols = ["main_category", "beginning_of_operation"]
    power = without_nan(col("total_power"))
    return (
        power_plants.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_plants"),
            sum_or_zero(power).alias("sum_power"),
            avg(power).alias("mean_power"),
        )
    )


def _with_supply_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "cars_per_evse": try_divide("sum_ecars", "n_evses"),
            "kw_per_car": try_divide("installed_kw", "sum_ecars"),
        }
    )


def _percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(100 * numerator, denominator)


def _region_name() -> Column:
    return region_of(col(CANTON)).alias("region_name")
