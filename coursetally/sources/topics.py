"""Message topics backed by Kafka or by a directory of archived Parquet files.

Both are read as a stream of `msg_offset`, `received_at` and `payload`.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coursetally.schemas import MESSAGES_SCHEMA
from coursetally.session import shuffle_partitions
from coursetally.sources.datasets import max_files_per_trigger_option
from coursetally.sources.workspace import resolve_hadoop_path

_OFFSET_DIGITS = 19


class Topic(Protocol):
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, or resume from the consumer's checkpoint."""

    def publish(self, payloads_df: DataFrame, label: str) -> None:
        """Publish each `payload` as one unkeyed message. Retries of a batch must reuse its label."""


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("payload"),
        F.col("partition").alias("msg_partition"),
        F.unix_micros("timestamp").alias("record_micros"),
    )


def message_position(messages_df: DataFrame) -> Column:
    """Return a sort key for message order. Evaluation fails if a message has a null offset.

    Kafka offsets are only ordered within a partition, so Kafka records sort by timestamp first.
    """
    offset = F.coalesce(
        "msg_offset", F.raise_error("A message has no offset, so its order is unknown")
    )
    if "msg_partition" in messages_df.columns:
        return F.struct("record_micros", offset.alias("msg_offset"), "msg_partition")
    return offset


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector. Retries publish duplicate messages."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int | None = None

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # Without `minPartitions`, a single task would decode an entire hot Kafka partition.
        min_partitions = str(shuffle_partitions(spark))
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
        )
        if self.batch_size:
            options["maxOffsetsPerTrigger"] = str(self.batch_size)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, payloads_df: DataFrame, label: str) -> None:
        records_df = payloads_df.select(F.col("payload").alias("value"))
        records_df.write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()


def _next_offset_expr(default: int) -> Column:
    return F.coalesce(F.max("msg_offset") + 1, F.lit(default)).alias("next_offset")


def _get_next_offset(messages_df: DataFrame, default: int) -> int:
    return messages_df.agg(_next_offset_expr(default)).first()[0]


@dataclass(frozen=True)
class FolderTopic:
    """A single-publisher topic of archived Parquet files, plus one subdirectory per published batch.

    Published messages get increasing, non-consecutive offsets in row order. Each batch is committed
    by an atomic rename, and retrying a committed batch is a no-op.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    batch_size: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGES_SCHEMA).options(
            **max_files_per_trigger_option(self.batch_size) | self.options
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(MESSAGES_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, payloads_df: DataFrame, label: str) -> None:
        spark = payloads_df.sparkSession
        fs, root = resolve_hadoop_path(spark, self.path)
        fs.mkdirs(root)
        if len(fs.globStatus(root.suffix(f"/batch-{'?' * _OFFSET_DIGITS}-{label}"))):
            return
        batches = fs.globStatus(root.suffix("/batch-*"))
        if len(batches):
            first_offset = int(
                batches[len(batches) - 1].getPath().getName().split("-")[1]
            )
        else:
            first_offset = _get_next_offset(self.read(spark), 0)

        offset = F.monotonically_increasing_id() + first_offset
        staging_dir = f"/_{uuid.uuid4().hex}"
        messages_df = payloads_df.select(offset, F.localtimestamp(), "payload").toDF(
            *MESSAGES_SCHEMA.names
        )
        observation = Observation()
        messages_df = messages_df.observe(observation, _next_offset_expr(first_offset))
        messages_df.write.parquet(f"{self.path}{staging_dir}/messages")
        # The directory name records the next batch's starting offset.
        batch_dir = f"/batch-{observation.get['next_offset']:0{_OFFSET_DIGITS}}-{label}"
        if not fs.rename(root.suffix(staging_dir), root.suffix(batch_dir)):
            raise OSError(f"Could not publish {self.path}{batch_dir}")
