"""Score localities for a new station by the predicted occupancy of one additional EVSE.

*Demand* at a location is the average number of cars charging nearby. A regression trained on
stations with usage reports predicts demand from nearby traffic and electric fleet size. Supply may
induce demand, but at most proportionally. Each locality's predicted demand is then divided among
its existing EVSEs and the new one.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    exp,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from chargehouse.columns import CANTON, STATION_ID
from chargehouse.functions.geo import is_in_country, make_point
from chargehouse.models.linear import clamp_rate
from chargehouse.operators.frames import sum_columns, union_all
from chargehouse.operators.grid import join_within_radius
from chargehouse.operators.ordering import with_global_row_number
from chargehouse.reports.energy import compute_canton_fleet_size
from chargehouse.reports.roads import build_counter_points
from chargehouse.storage.scratch import checkpoint

# EVSEs within this radius share demand. Traffic and fleet size are summed per catchment radius.
COMPETITOR_RADIUS_KM = 1
CATCHMENT_RADII_KM = (3, 5)
FOLDS = 5

DEMAND_FEATURES = [
    f"{metric}_{radius}km"
    for metric in ("traffic", "fleet")
    for radius in CATCHMENT_RADII_KM
]

_POSITION_COLUMNS = ["longitude", "latitude"]
# Nearby locations are correlated, so folds are assigned by grid cells of this size in degrees.
_FOLD_CELL_DEGREES = 0.1
_MIN_OCCUPANCY = 0.005
_RIDGE_PENALTY = 1.0


def compute_evse_occupancy(evse_usage: DataFrame) -> DataFrame:
    """Compute each EVSE's ratio of occupied to in-service minutes over all valid usage reports.

    Multiple reports for the same month are averaged.
    """
    service = col("service_minutes")
    occupied = col("occupied_minutes")
    return (
        evse_usage.filter((service > 0) & occupied.between(0, service))
        .groupBy("evse_id", "month")
        .agg(avg(service).alias("service"), avg(occupied).alias("occupied"))
        .groupBy("evse_id")
        .agg((F.sum("occupied") / F.sum("service")).alias("occupancy"))
    )


def aggregate_charging_spots(
    evses: DataFrame, locations: DataFrame, evse_usage: DataFrame
) -> DataFrame:
    """One row per exact position in the country with its `n_evses` and their mean `occupancy`."""
    return (
        evses.join(compute_evse_occupancy(evse_usage), "evse_id", "left")
        .join(locations.toDF(STATION_ID, *_POSITION_COLUMNS), STATION_ID)
        .filter(is_in_country(*map(col, _POSITION_COLUMNS)))
        .groupBy(*_POSITION_COLUMNS)
        .agg(count("*").alias("n_evses"), avg("occupancy").alias("occupancy"))
    )


def estimate_local_fleets(
    postal_areas: DataFrame, postal_pairs: DataFrame, cars: DataFrame
) -> DataFrame:
    """Add each locality's canton and `fleet`, the canton's electric cars allocated by population."""
    cantons = postal_pairs.groupBy("postal_code").agg(F.max(CANTON).alias(CANTON))
    areas_with_canton = postal_areas.join(cantons, "postal_code", "left")
    residents = areas_with_canton.groupBy(CANTON).agg(
        F.sum("population").alias("residents")
    )
    canton_totals = residents.join(compute_canton_fleet_size(cars), CANTON)
    fleet = col("population") * try_divide("sum_ecars", "residents")
    return areas_with_canton.join(canton_totals, CANTON, "left").select(
        *postal_areas.columns, CANTON, fleet.alias("fleet")
    )


def build_spatial_features(
    spots: DataFrame, localities: DataFrame, traffic_points: DataFrame
) -> DataFrame:
    """Compute `evses_nearby` and `DEMAND_FEATURES` at the position of every spot and locality.

    `traffic_points` comes from `roads.build_traffic_points`. Positions outside the country are
    excluded.
    """
    position = make_point(*map(col, _POSITION_COLUMNS)).alias("point")
    localities = localities.filter(is_in_country(*map(col, _POSITION_COLUMNS)))
    distinct_positions = (
        union_all([spots, localities]).select(*_POSITION_COLUMNS).distinct()
    )
    centres = checkpoint(distinct_positions.select(*_POSITION_COLUMNS, position))

    counters = build_counter_points(
        traffic_points.withColumnRenamed("annual_average", "traffic")
    )
    sources = union_all(
        [counters.select("traffic", "point"), localities.select("fleet", position)]
    )
    feature_sums = [
        F.sum(when((col("distance_km") <= radius) & (col(metric) > 0), col(metric)))
        for metric in ("traffic", "fleet")
        for radius in CATCHMENT_RADII_KM
    ]
    catchments = join_within_radius(centres, sources, max(CATCHMENT_RADII_KM)).groupBy(
        *_POSITION_COLUMNS
    )
    features = catchments.agg(
        *(
            F.round(total, 3).alias(name)
            for total, name in zip(feature_sums, DEMAND_FEATURES)
        )
    )
    supply = spots.select(col("n_evses").alias("evses_nearby"), position)
    competitors = join_within_radius(centres, supply, COMPETITOR_RADIUS_KM).groupBy(
        *_POSITION_COLUMNS
    )
    with_supply = centres.join(
        competitors.agg(*sum_columns("evses_nearby")), _POSITION_COLUMNS, "left"
    )
    return with_supply.join(features, _POSITION_COLUMNS, "left").drop("point").fillna(0)


def rank_localities(
    spots: DataFrame, localities: DataFrame, traffic_points: DataFrame
) -> DataFrame:
    """Train on `aggregate_charging_spots` and score `estimate_local_fleets`; see `score_areas`."""
    spots = checkpoint(spots)
    localities = checkpoint(localities)
    features = checkpoint(build_spatial_features(spots, localities, traffic_points))
    areas = localities.join(features, _POSITION_COLUMNS, "left")
    return score_areas(
        spots.join(features, _POSITION_COLUMNS),
        areas.select(*localities.columns, "evses_nearby", *DEMAND_FEATURES),
    )


def score_areas(training_df: DataFrame, areas: DataFrame) -> DataFrame:
    """Fit the model on training rows with an `occupancy` and add these columns to `areas`.

    - `present_occupancy`: predicted occupancy per existing EVSE; null if the area has none.
    - `new_evse_occupancy`: predicted occupancy with one additional EVSE, which is never higher.
    - `skill`: cross-validated R-squared, the relative reduction in held-out squared error compared
      with predicting the mean. Near or below 0, the ranks are not meaningful.
    - `site_rank`: 1 for the highest `new_evse_occupancy`; null for areas without a score.
    """
    grid_cell = (floor(col(name) / _FOLD_CELL_DEGREES) for name in _POSITION_COLUMNS)
    training_df = training_df.dropna(subset=["occupancy"])
    training_df = checkpoint(
        training_df.withColumn("fold", pmod(xxhash64(*grid_cell), FOLDS))
    )
    moments = _moments_per_fold(training_df)
    supply = col("evses_nearby")
    coefficients = _fit_coefficients(moments.sum(axis=0))
    scored = areas.withColumns(
        {
            "present_occupancy": _predict_occupancy(
                coefficients, when(supply > 0, supply)
            ),
            "new_evse_occupancy": _predict_occupancy(coefficients, supply + 1),
            "skill": lit(_cross_validated_r2(training_df, moments)).cast("double"),
        }
    )
    ranked = with_global_row_number(
        scored, "site_rank", [desc("new_evse_occupancy"), "area_id"]
    )
    is_scored = col("new_evse_occupancy").isNotNull()
    return ranked.withColumn("site_rank", when(is_scored, col("site_rank")))


def _terms(supply: Column) -> list[Column]:
    return [log(supply), *(log1p(name) for name in DEMAND_FEATURES), lit(1.0)]


def _moments_per_fold(training_df: DataFrame) -> np.ndarray:
    """Compute each fold's cross-product matrix of the regression terms and log demand."""
    supply = col("evses_nearby")
    variables = [
        *_terms(supply),
        log(greatest("occupancy", lit(_MIN_OCCUPANCY)) * supply),
    ]
    cross_products = array(
        *(array(*(F.sum(a * b) for b in variables)) for a in variables)
    )
    moments = np.zeros((FOLDS, len(variables), len(variables)))
    for fold, fold_moments in training_df.groupBy("fold").agg(cross_products).collect():
        moments[fold] = fold_moments
    return moments


def _fit_coefficients(moments: np.ndarray) -> list[float] | None:
    """Fit ridge coefficients for `_terms`, clipping the supply elasticity to [0, 1].

    Returns None if there are no training rows.
    """
    gram = moments[:-1, :-1]
    xty = moments[:-1, -1]
    n_rows = moments[-2, -2]
    if not n_rows:
        return None
    regularised_gram = gram + np.diag([_RIDGE_PENALTY] * (len(gram) - 1) + [0])
    supply_elasticity = np.clip(np.linalg.solve(regularised_gram, xty)[0], 0, 1)
    other_coefficients = np.linalg.solve(
        regularised_gram[1:, 1:], xty[1:] - supply_elasticity * regularised_gram[1:, 0]
    )
    coefficients = np.append(supply_elasticity, other_coefficients)
    # Log-normal bias correction: add half the residual variance to predict the mean, not the median.
    coefficients[-1] += (
        (moments[-1, -1] - 2 * coefficients @ xty + coefficients @ gram @ coefficients)
        / n_rows
        / 2
    )
    return coefficients.tolist()


def _predict_occupancy(coefficients: Sequence[float] | None, supply: Column) -> Column:
    if coefficients is None:
        return lit(None).cast("double")
    demand = exp(
        sum(
            coefficient * term
            for coefficient, term in zip(coefficients, _terms(supply))
        )
    )
    return clamp_rate(demand / supply)


def _cross_validated_r2(training_df: DataFrame, moments: np.ndarray) -> float | None:
    fold_coefficients = (
        _fit_coefficients(np.delete(moments, fold, axis=0).sum(axis=0))
        for fold in range(FOLDS)
    )
    predictions = array(
        *(
            _predict_occupancy(coefficients, col("evses_nearby"))
            for coefficients in fold_coefficients
        )
    )
    mse = avg((get(predictions, col("fold").cast("int")) - col("occupancy")) ** 2)
    return training_df.agg(
        F.round(1 - try_divide(mse, var_pop("occupancy")), 4)
    ).first()[0]
