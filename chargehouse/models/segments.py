"""Cluster stations by daily usage profile, such as overnight, workplace or shopping use."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, floor, lit, sqrt, when

from chargehouse.columns import STATION_ID
from chargehouse.functions.stamps import hour_of_day
from chargehouse.operators.samples import count_samples
from chargehouse.storage.scratch import checkpoint

# Occupancy rates for hours 0-5, 6-11, 12-17 and 18-23.
RATE_COLUMNS = ("night_rate", "morning_rate", "afternoon_rate", "evening_rate")

_MAX_ITERATIONS = 100
_MAX_SEED_ATTEMPTS = 10


def build_usage_profiles(status_log: DataFrame, evses: DataFrame) -> DataFrame:
    """Compute each station's occupancy rate per quarter of the day, or 0 without samples."""

    def occupancy_rate(index: int) -> Column:
        n_occupied, n_samples = (
            F.sum(when(col("quarter") == index, col(count_column)))
            for count_column in ("n_occupied", "n_samples")
        )
        return coalesce(n_occupied / n_samples, lit(0.0))

    quarter = floor(hour_of_day(col("sampled_at")) / 6).alias("quarter")
    return (
        count_samples(status_log, quarter)
        .join(evses.dropna(subset=[STATION_ID]), "evse_id")
        .groupBy(STATION_ID)
        .agg(
            *(
                occupancy_rate(index).alias(name)
                for index, name in enumerate(RATE_COLUMNS)
            )
        )
    )


def segment_stations(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each profile's k-means `segment` and its `centre_distance` from the segment centroid."""
    profiles = checkpoint(profiles)
    assembler = VectorAssembler(inputCols=list(RATE_COLUMNS), outputCol="features")
    effective_k = profiles.select(*RATE_COLUMNS).distinct().limit(num_segments).count()
    if effective_k > 1:
        vectors = assembler.transform(profiles)
        assigned = _fit_kmeans(vectors, effective_k).transform(vectors)
    else:
        assigned = profiles.withColumn("segment", lit(0))
    centroids = assigned.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in RATE_COLUMNS)
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in RATE_COLUMNS)
    )
    # Safe to broadcast: one centroid per segment.
    return assigned.join(broadcast(centroids), "segment").select(
        *profiles.columns, "segment", distance.alias("centre_distance")
    )


def _fit_kmeans(vectors: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a poor initialisation leaves a cluster empty."""
    for seed in range(_MAX_SEED_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="segment"
        )
        model = kmeans.fit(vectors)
        if all(model.summary.clusterSizes):
            break
    return model
