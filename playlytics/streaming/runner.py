"""Helpers for starting, monitoring and stopping streaming queries."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from playlytics import filesystem
from playlytics.sources.batched import AppendTable
from playlytics.sources.tables import DocumentTable
from playlytics.workspace import scratch_folder, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

# Small batches are coalesced to avoid writing one tiny file per state partition.
_MIN_ROWS_PER_TASK = 10_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval of a streaming query."""

    checkpoint: str
    interval: str | None = "10 seconds"

    @classmethod
    def once(cls, checkpoint: str) -> "Schedule":
        """Return a schedule that processes all available records as one batch, then stops."""
        return cls(checkpoint, None)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query on this schedule.

        Defaults to RocksDB if the session has no state store configured, because several queries
        keep state for every key and that state must not be limited by the heap size.
        """
        if spark.conf.get(_STATE_STORE_SETTING, None) is None:
            spark.conf.set(
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                "true",
            )
            spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    handler: BatchHandler,
    target: AppendTable | DocumentTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with the new or updated rows of each non-empty micro-batch.

    A new checkpoint restarts batch IDs at 0. A ``target`` written under an earlier checkpoint would
    treat those batches as duplicates, so that combination raises ``ValueError``.
    """
    if (
        not filesystem.exists(df.sparkSession, f"{schedule.checkpoint}/offsets/*")
        and target.has_batches()
    ):
        raise ValueError(
            f"The target was written under another checkpoint than {schedule.checkpoint}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates every partition, which a stateful query needs in order to commit its state.
            if row_count := batch_df.count():
                with scratch_scope():
                    handler(
                        batch_df.coalesce(math.ceil(row_count / _MIN_ROWS_PER_TASK)),
                        batch_id,
                    )
        finally:
            batch_df.unpersist()

    return schedule.start(
        df.sparkSession, df.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def apply_with_state(
    df: DataFrame,
    key: str,
    update_func: Callable,
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    """Apply ``update_func`` to the rows and state of each key in a micro-batch. State never expires."""
    return df.groupBy(key).applyInPandasWithState(
        update_func, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def run_backlog(
    start_query: Callable[..., StreamingQuery],
    stream: DataFrame,
    target: Any,
    *args: Any,
) -> None:
    """Run one of the ``start_`` functions over all available records, using a temporary checkpoint."""
    await_and_log_late_rows(
        start_query(
            stream, target, Schedule.once(scratch_folder(stream.sparkSession)), *args
        )
    )


def await_and_log_late_rows(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging how many rows the watermark dropped in each batch."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(10)
        for progress in query.recentProgress:
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped and progress.batchId > last_logged_batch_id:
                _log.warning(
                    "Batch %d dropped %d partial counts of closed windows",
                    progress.batchId,
                    dropped,
                )
                last_logged_batch_id = progress.batchId


def stop_when_drained(query: StreamingQuery) -> None:
    """Stop a query after it processes all available records, even if rate limiting splits them into many batches."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
