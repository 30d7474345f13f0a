"""Streaming jobs that publish to the sales topic, consume it, and load it into the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursetally.jobs.marts import BY_MONTH, open_mart
from coursetally.operators.joins import null_safe_join
from coursetally.plans.sales.mart import (
    merge_daily_sales,
    aggregate_daily_sales,
    compute_month_to_date,
)
from coursetally.plans.staging import events
from coursetally.plans.staging.sales import filter_completed, stage_sales
from coursetally.schemas import COMPLETED
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Grain, Partitioning
from coursetally.sources.topics import Topic
from coursetally.streaming.runner import Batch, StreamRun


def publish_sales(orders: DataFrame, topic: Topic, run: StreamRun) -> StreamingQuery:
    """Publish every payment as a JSON event: exactly once to a directory, at least once to Kafka.

    Each batch is sorted by order ID and creation time so that a cancellation follows its sale.
    """
    sort_keys = [
        "order_id",
        "created_at",
        ~F.col("payment_status").eqNullSafe(COMPLETED),
    ]

    def publish_batch(batch: Batch) -> None:
        topic.publish(events.encode_events(batch.rows.orderBy(sort_keys)), batch.label)

    return run.each_batch(orders, publish_batch, cache=False)


def stream_orders_to_sink(
    messages: DataFrame,
    run: StreamRun,
    sink: str = "console",
    sink_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Write the order and course IDs of every parseable message to a Spark streaming sink."""
    writer = events.extract_order_feed(messages).writeStream.format(sink)
    return run.start(writer.options(**(sink_options or {})))


def _decode_and_validate(
    messages: DataFrame, needs_order_id: bool = False
) -> DataFrame:
    """Decode and validate messages, keeping the raw payload only for those to be quarantined."""
    decoded = events.decode_events(messages)
    is_valid = F.col("verdict") == events.OK
    if needs_order_id:
        is_missing_order_id = is_valid & F.col("order_id").isNull()
        decoded = decoded.withColumn(
            "verdict",
            F.when(is_missing_order_id, "no_order_id").otherwise(F.col("verdict")),
        )
    return events.clear_valid_payloads(decoded)


def _quarantine_invalid_events(batch: Batch, table: str) -> None:
    BatchPartitionedTable(table).store(events.set_aside(batch.rows), batch.label)


def append_events(
    messages: DataFrame, table: str, quarantine_table: str, run: StreamRun
) -> StreamingQuery:
    """Append valid messages to a typed staging table and quarantine the rest."""

    def append_batch(batch: Batch) -> None:
        _quarantine_invalid_events(batch, quarantine_table)
        staged = stage_sales(events.filter_valid_events(batch.rows), "msg_offset")
        BatchPartitionedTable(table).store(staged, batch.label)

    return run.each_batch(
        _decode_and_validate(messages),
        append_batch,
        logs=[BatchPartitionedTable(table), BatchPartitionedTable(quarantine_table)],
    )


def deduplicate_events(
    messages: DataFrame,
    table: str,
    quarantine_table: str,
    run: StreamRun,
    grain: Grain = "day",
) -> StreamingQuery:
    """Append the first occurrence of each sale event, dropping duplicates however late they arrive.

    The target table serves as the deduplication state. Duplicates share a sale date, so each batch reads
    only the partitions for its own dates. Malformed messages and those without an order ID are quarantined.
    """
    target = BatchPartitionedTable(table, Partitioning("sale_date", grain))

    def append_new_events(batch: Batch) -> None:
        _quarantine_invalid_events(batch, quarantine_table)
        valid_events = events.filter_valid_events(batch.rows)
        new_events = valid_events.groupBy(events.PUBLISHED_FIELDS).agg(
            F.min("msg_offset").alias("msg_offset")
        )
        if batch.spark.catalog.tableExists(table):
            existing_events = target.read(
                batch.spark,
                target.partitioning.periods_in(valid_events),
                without=batch.label,
            )
            new_events = null_safe_join(
                new_events,
                existing_events.drop("msg_offset"),
                events.PUBLISHED_FIELDS,
                "left_anti",
            )
        target.store(new_events, batch.label)

    validated = _decode_and_validate(messages, needs_order_id=True)
    return run.each_batch(
        validated,
        append_new_events,
        logs=[target, BatchPartitionedTable(quarantine_table)],
    )


def maintain_mart(
    messages: DataFrame, mart: str, quarantine_table: str, run: StreamRun
) -> StreamingQuery:
    """Incrementally update the month-to-date mart. A late sale updates its day and the rest of its month."""

    def merge_sales(batch: Batch) -> None:
        table = open_mart(batch.spark, mart)
        if batch.is_applied_to(table):
            return
        _quarantine_invalid_events(batch, quarantine_table)
        sales = filter_completed(events.filter_valid_events(batch.rows))
        months = BY_MONTH.periods_in(sales)
        daily_sales = merge_daily_sales(
            table.read(months), aggregate_daily_sales(sales)
        )
        table.replace(months, compute_month_to_date(daily_sales), batch.marks)

    return run.each_batch(
        _decode_and_validate(messages),
        merge_sales,
        logs=[BatchPartitionedTable(quarantine_table)],
    )
