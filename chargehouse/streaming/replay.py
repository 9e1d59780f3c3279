"""Replay stored history through a streaming job, for example to test a change on real data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargehouse.concurrency import run_concurrently
from chargehouse.operators.ordering import compute_equal_width_ranges
from chargehouse.storage.files import base_name, move
from chargehouse.storage.scratch import new_scratch_path


def replay_history(
    history_df: DataFrame,
    order_col: Column,
    columns: Sequence[str],
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `columns` of `history_df` to a job, in equal-width ranges of the integer `order_col`.

    Each range is moved into the input directory in full before the job is started from its
    checkpoint. This preserves the order no matter how many files a range has. The job must
    terminate on its own.
    """
    spark = history_df.sparkSession

    def stage_batch(bounds: tuple[int, int]) -> str:
        staging_dir = new_scratch_path(spark, "delivery")
        history_df.filter(order_col.between(*bounds)).select(*columns).write.parquet(
            staging_dir
        )
        return staging_dir

    input_dir = new_scratch_path(spark, "inbox")
    reader = spark.readStream.schema(history_df.select(*columns).schema)
    for staging_dir in run_concurrently(
        spark,
        stage_batch,
        compute_equal_width_ranges(history_df, order_col, num_batches),
    ):
        move(spark, staging_dir, f"{input_dir}/{base_name(staging_dir)}")
        start_job(
            reader.parquet(input_dir, recursiveFileLookup=True)
        ).awaitTermination()
