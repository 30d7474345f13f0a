from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from coursetally.commands import resolve_topic
from coursetally.schemas import MESSAGES_SCHEMA
from coursetally.sources.datasets import follow
from coursetally.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from coursetally.streaming.runner import StreamRun
from tests.support import assert_rows, files_read


def test_resolves_address_to_kafka_or_folder_topic(spark, configure):
    configure({"spark.coursetally.topic.maxOffsetsPerTrigger": "9"})
    options = {"maxOffsetsPerTrigger": "9"}
    assert resolve_topic(spark, "kafka://a:9092,b:9092/sales") == KafkaTopic(
        "a:9092,b:9092", "sales", options
    )
    assert resolve_topic(spark, "/archive/sales") == FolderTopic(
        "/archive/sales", options
    )


def test_converts_kafka_records_to_message_schema(spark):
    records = spark.range(1).select(
        F.lit(b"{}").alias("value"),
        F.col("id").alias("offset"),
        F.lit(3).alias("partition"),
        F.lit("2026-06-08 10:00:00").cast("timestamp").alias("timestamp"),
    )
    messages = from_kafka_records(records)
    assert messages.dtypes[:3] == spark.createDataFrame([], MESSAGES_SCHEMA).dtypes
    assert_rows(
        messages.drop("record_micros"), [(0, datetime(2026, 6, 8, 10), b"{}", 3)]
    )


def test_streams_multi_file_table_in_micro_batches(spark, space):
    spark.range(0, 6, 1, 3).write.parquet(space.path("data/numbers.parquet"))
    batch_sizes = []
    stream = follow(spark, space.path("data"), "numbers", batch_size=1)
    run = StreamRun(space.path("progress"))
    run.each_batch(
        stream, lambda batch: batch_sizes.append(batch.rows.count())
    ).awaitTermination()
    assert batch_sizes == [2, 2, 2]


def test_publish_names_batch_by_next_offset_without_rereading(spark, space):
    topic = FolderTopic(space.path("topic"))
    # Synthetic payloads: duplicates and nulls.
    payloads = spark.range(0, 6, 1, 3).select(
        F.when(F.col("id") < 4, F.lit(b"{}")).alias("payload")
    )
    batches = {
        "a": payloads.filter("false"),
        "b": payloads,
        "c": payloads.filter("length(payload) > 2").orderBy("payload"),
        "d": payloads.orderBy("payload"),
    }
    end_offsets = {}
    for label, batch_df in batches.items():
        with files_read(spark) as files:
            topic.publish(batch_df, label)
        assert files == []
        offsets = [row.msg_offset for row in topic.read(spark).collect()]
        end_offsets[label] = max(offsets, default=-1) + 1
    name_parts = (
        Path(file).parts[-3].split("-") for file in topic.read(spark).inputFiles()
    )
    assert {
        label: int(end_offset) for _, end_offset, label in name_parts
    } == end_offsets
    assert len(offsets) == len(set(offsets)) == 12
