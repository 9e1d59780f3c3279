"""Intermediate results that outlive an executor, kept in the folder `spark.checkpoint.dir`."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_SETUP_LOCK = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning and the order within each partition."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back.

    Unlike a checkpoint, the result has accurate size statistics. Iterative algorithms need these
    because join size estimates multiply and would otherwise grow without bound across iterations.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="chargehouse-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")
