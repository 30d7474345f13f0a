"""Helpers for starting streaming queries and applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coursetally.operators.evaluation import cached, temporary_scratch
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import PeriodTable

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _checkpoint_mismatch_error(table: str) -> RuntimeError:
    return RuntimeError(
        f"{table} was filled under another checkpoint; a replay would count twice."
    )


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a restart, Spark may replay the last batch with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def label(self) -> str:
        """The batch's identifier in a `BatchPartitionedTable`."""
        return f"{self.stream_id}-{self.number}"

    @property
    def marks(self) -> dict[str, str]:
        """Commit metadata stored with a `PeriodTable` write to make it idempotent."""
        return {"stream": self.stream_id, "batch": str(self.number)}

    def is_applied_to(self, table: PeriodTable) -> bool:
        if table.marks.get("stream", self.stream_id) != self.stream_id:
            raise _checkpoint_mismatch_error(table.name)
        return int(table.marks.get("batch", -1)) >= self.number


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    With an `interval` such as "5 minutes", the query runs until stopped. Without one, it processes
    all available data and terminates; the next run resumes from the checkpoint.

    `batch_size` is the maximum number of files or Kafka messages that sources should read per batch.
    Every batch adds partitions to the stream's log tables, which are compacted every `compact_every` batches.
    """

    checkpoint: str
    interval: str | None = None
    batch_size: int | None = None
    compact_every: int = 50

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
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

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[Batch], None],
        cache: bool = True,
        logs: Sequence[BatchPartitionedTable] = (),
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch's new rows or updated aggregates.

        Rows are cached to avoid recomputation. Disable `cache` for plain source rows, which are cheaper
        to reread. `logs` lists the tables that only this stream appends to.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch = Batch(batch_df, stream_id, batch_id)
            for log in logs:
                if batch_id == 0 and log.labels(batch.spark) - {batch.label}:
                    raise _checkpoint_mismatch_error(log.name)
                if batch_id and batch_id % self.compact_every == 0:
                    log.compact(batch.spark, without=batch.label)
            with temporary_scratch(), cached(batch_df) if cache else nullcontext():
                handler(batch)

        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session overrides it."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
