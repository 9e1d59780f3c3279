"""Clean up shuffle files to free executor disk space as soon as a step's output is written."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for each query that completes inside the `with` block.

    Otherwise shuffle files remain until garbage collection, so a multi-step job needs disk space
    for all its shuffles at once. Use this around writes, whose shuffle output is never reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
