"""Write streams to stored tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargehouse.storage.store import CombineFn, TableStore
from chargehouse.storage.table import Table


@dataclass(frozen=True)
class StreamSink:
    """The table store, checkpoint location and trigger interval of a streaming job.

    Without an `interval` such as `"1 minute"`, the job processes the available data and stops.
    Restarting it with the same `checkpoint_dir` resumes where it left off.
    """

    store: TableStore
    checkpoint_dir: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and a label that is stable across retries."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    batch_df, _build_batch_label(batch_df, batch_id)
                )
            )
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def merge_into(
        self,
        table: Table,
        stream_df: DataFrame,
        compute_changes: Callable[[DataFrame], DataFrame],
        combine: CombineFn,
    ) -> StreamingQuery:
        """Merge each micro-batch's changes into `table`.

        Spark may replay the last batch after a restart. To keep the merge idempotent, a batch is
        skipped if the table already has its label.
        """

        def merge_batch(batch_df: DataFrame, label: str) -> None:
            if not self.store.has_label(table, label):
                self.store.merge(table, compute_changes(batch_df), combine, label)

        return self.start(stream_df, merge_batch)


def _build_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Build a label from the batch and query IDs, since batch IDs reset with a new checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"batch{batch_id}-{query_id}"
