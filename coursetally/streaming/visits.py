"""Streaming producer and consumer for the behaviour log's topic of JSON visit messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursetally.functions.columns import all_not_null
from coursetally.functions.times import hour_start
from coursetally.operators.evaluation import materialize
from coursetally.operators.joins import null_safe_join
from coursetally.plans.staging import events
from coursetally.schemas import DEVICE_HOUR_AUDIENCE_SCHEMA, VISITS_SCHEMA
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Grain, Partitioning
from coursetally.sources.topics import Topic
from coursetally.sources.versions import VersionedTable
from coursetally.streaming.runner import Batch, StreamRun

_HOUR_KEY = ["hour_start", "device"]


def publish_visits(visits: DataFrame, topic: Topic, run: StreamRun) -> StreamingQuery:
    """Publish every visit as a JSON message: exactly once to a folder, at least once to Kafka."""
    messages = events.encode_visits(visits)
    return run.each_batch(
        messages, lambda batch: topic.publish(batch.rows, batch.label), cache=False
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_HOUR_KEY).sum().toDF(*DEVICE_HOUR_AUDIENCE_SCHEMA.names)


def load_visit_messages(
    messages: DataFrame,
    table: str,
    hourly: str,
    quarantine: str,
    run: StreamRun,
    grain: Grain = "day",
) -> StreamingQuery:
    """Append JSON visits to a typed `table` and maintain view and distinct user counts per hour and device.

    Distinct counts are not additive across batches, so `<hourly>_users` tracks the users already
    counted per hour and device, and each batch adds only new ones. Malformed messages are quarantined.
    """
    partitioning = Partitioning("hour_start", grain)
    visits_table = BatchPartitionedTable(table)
    quarantine_table = BatchPartitionedTable(quarantine)
    users_table = BatchPartitionedTable(f"{hourly}_users", partitioning)
    hourly_table = VersionedTable(hourly, partitioning, _HOUR_KEY)
    hourly_table.create(messages.sparkSession, DEVICE_HOUR_AUDIENCE_SCHEMA)

    def process_batch(batch: Batch) -> None:
        quarantine_table.store(events.set_aside(batch.rows), batch.label)
        visits = events.filter_valid_events(batch.rows).select(
            *VISITS_SCHEMA.names, "received_at"
        )
        visits_table.store(visits, batch.label)

        visits = visits.withColumn("hour_start", hour_start("visit_time"))
        counts = visits.select(
            *_HOUR_KEY, F.lit(1), all_not_null("connection_id").cast("int"), F.lit(0)
        )
        batch_users = (
            visits.filter(all_not_null("user_id"))
            .select(*_HOUR_KEY, "user_id")
            .distinct()
        )
        users_table.create(batch.spark, batch_users.schema)
        # Skip the lookups for the first batch, which is often the largest: no earlier users or totals exist.
        if any(
            log.labels(batch.spark) - {batch.label}
            for log in (hourly_table.log, users_table)
        ):
            deltas = materialize(_sum_hourly_counts(counts))
            periods = partitioning.periods_in(deltas)
            seen_users = users_table.read(batch.spark, periods, without=batch.label)
            batch_users = null_safe_join(
                batch_users, seen_users, batch_users.columns, "left_anti"
            )
            counts = hourly_table.find(
                deltas.select(_HOUR_KEY), periods, without=batch.label
            ).union(deltas)
        users_table.store(batch_users, batch.label)

        new_users = users_table.read_delivery(batch.spark, batch.label)
        totals = _sum_hourly_counts(
            counts.union(new_users.select(*_HOUR_KEY, F.lit(0), F.lit(0), F.lit(1)))
        )
        hourly_table.write(totals, batch.label, batch.number)

    decoded = events.clear_valid_payloads(events.decode_visits(messages))
    return run.each_batch(
        decoded,
        process_batch,
        logs=[visits_table, quarantine_table, users_table, hourly_table.log],
    )
