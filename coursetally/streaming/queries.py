"""Entry points that run the streaming jobs on a directory of raw tables.

Each streams all available input in a new workspace and returns the stored result. Because this
replays a long history at once, the tables are partitioned by month.
`batch_size` is the maximum number of files per micro-batch and does not affect the results.
"""

from pyspark.sql import DataFrame, SparkSession

from coursetally.jobs.marts import read_mart
from coursetally.plans.staging.events import (
    PUBLISHED_FIELDS,
    decode_events,
    filter_valid_events,
)
from coursetally.plans.staging.sales import stage_sales
from coursetally.sources.datasets import follow, load
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import read_period_table
from coursetally.sources.topics import FolderTopic
from coursetally.sources.warehouse import read_table
from coursetally.sources.workspace import Workspace
from coursetally.streaming import events, journeys, orders, traffic
from coursetally.streaming.runner import StreamRun
from coursetally.streaming.visits import load_visit_messages, publish_visits


def _create_stream_run(spark: SparkSession) -> tuple[Workspace, StreamRun]:
    workspace = Workspace.create(spark)
    return workspace, StreamRun(workspace.path("progress"))


def _materialize_stream(stream: DataFrame) -> DataFrame:
    """Write a stateless stream to a Parquet sink and read it back as a batch DataFrame."""
    workspace, run = _create_stream_run(stream.sparkSession)
    run.start(
        stream.writeStream.format("parquet").option("path", workspace.path("rows"))
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(
        workspace.path("rows")
    )


def stream_publish_sales(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Publish every payment to a topic and return the messages with their decoded fields."""
    workspace, run = _create_stream_run(spark)
    topic = FolderTopic(workspace.path("topic"))
    events.publish_sales(
        follow(spark, data_dir, "course_orders", batch_size), topic, run
    ).awaitTermination()
    published = decode_events(topic.read(spark))
    return published.select(
        published["payload"].cast("string").alias("message"), *PUBLISHED_FIELDS
    )


def stream_subscribe_sales(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Consume the sales topic from the earliest offset and return the raw messages."""
    return _materialize_stream(follow(spark, data_dir, "sale_messages", batch_size))


def stream_stage_sales(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Parse valid sale events into the staging schema as they arrive."""
    messages = follow(spark, data_dir, "sale_messages", batch_size)
    return _materialize_stream(
        stage_sales(filter_valid_events(decode_events(messages)))
    )


def stream_order_feed(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return the order and course IDs of every parseable message."""
    workspace, run = _create_stream_run(spark)
    messages = follow(spark, data_dir, "sale_messages", batch_size)
    output_path = workspace.path("feed")
    events.stream_orders_to_sink(
        messages, run, "parquet", {"path": output_path}
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_append_table(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Load the sales topic into a staging table and return its rows."""
    workspace, run = _create_stream_run(spark)
    messages = follow(spark, data_dir, "sale_messages", batch_size)
    table = workspace.table("sale_events")
    events.append_events(
        messages, table, workspace.table("quarantine"), run
    ).awaitTermination()
    return BatchPartitionedTable(table).read(spark)


def stream_dedup_sales(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return the deduplicated events from the sales topic."""
    workspace, run = _create_stream_run(spark)
    messages = follow(spark, data_dir, "sale_messages", batch_size)
    table = workspace.table("distinct_events")
    events.deduplicate_events(
        messages, table, workspace.table("quarantine"), run, "month"
    ).awaitTermination()
    return read_table(spark, table).select(*PUBLISHED_FIELDS, "msg_offset")


def stream_mtd_mart(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return the month-to-date mart, built incrementally from the sales topic."""
    workspace, run = _create_stream_run(spark)
    messages = follow(spark, data_dir, "sale_messages", batch_size)
    mart = workspace.table("mart")
    events.maintain_mart(
        messages, mart, workspace.table("quarantine"), run
    ).awaitTermination()
    return read_mart(spark, mart)


def stream_order_state(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Apply the CDC feed and return each order's current state."""
    workspace, run = _create_stream_run(spark)
    changes = follow(spark, data_dir, "order_changes", batch_size)
    table = workspace.table("order_state")
    orders.maintain_order_state(changes, table, run, "month").awaitTermination()
    return read_period_table(spark, table)


def stream_course_leaderboard(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return the course ranking, excluding duplicate events and cancelled sales."""
    workspace, run = _create_stream_run(spark)
    messages = follow(spark, data_dir, "sale_messages", batch_size)
    table = workspace.table("leaderboard")
    orders.maintain_leaderboard(messages, table, run, "month").awaitTermination()
    return read_table(spark, table)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return visit counts per clock hour, including late-arriving visits."""
    workspace, run = _create_stream_run(spark)
    visits = follow(spark, data_dir, "user_connections", batch_size)
    table = workspace.table("hourly_traffic")
    traffic.maintain_hourly_traffic(visits, table, run).awaitTermination()
    return read_period_table(spark, table)


def stream_closed_hour_traffic(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return hourly traffic by device. Each window is emitted once, one hour after it ends."""
    workspace, run = _create_stream_run(spark)
    visits = follow(spark, data_dir, "user_connections", batch_size)
    table = workspace.table("closed_hours")
    quarantine_table = workspace.table("quarantine")
    visit_count = load(spark, data_dir, "user_connections").count()
    traffic.publish_closed_hours(
        visits, table, quarantine_table, run, backlog=visit_count
    ).awaitTermination()
    traffic.close_open_hours(spark, table)
    return BatchPartitionedTable(table).read(spark)


def stream_trending_pages(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return the three most viewed pages per one-hour window, sliding every 15 minutes."""
    workspace, run = _create_stream_run(spark)
    visits = follow(spark, data_dir, "user_connections", batch_size)
    table = workspace.table("trending_pages")
    traffic.maintain_trending_pages(visits, table, run, "month").awaitTermination()
    return read_period_table(spark, table)


def stream_visit_sessions(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Sessionize the visit stream and return each user's sessions."""
    workspace, run = _create_stream_run(spark)
    visits = follow(spark, data_dir, "user_connections", batch_size)
    table = workspace.table("sessions")
    journeys.maintain_sessions(visits, table, run, "month").awaitTermination()
    return read_period_table(spark, table)


def stream_view_to_purchase(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Join the visit and order streams and return purchases made within an hour of viewing the course."""
    workspace, run = _create_stream_run(spark)
    table = workspace.table("prompt_purchases")
    journeys.match_views_to_purchases(
        follow(spark, data_dir, "user_connections", batch_size),
        follow(spark, data_dir, "course_orders", batch_size),
        load(spark, data_dir, "course_catalog"),
        table,
        run,
        "month",
    ).awaitTermination()
    return read_period_table(spark, table)


def stream_visit_topic_load(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Load visits through a JSON topic and return views and distinct users per clock hour and device."""
    workspace, run = _create_stream_run(spark)
    topic = FolderTopic(workspace.path("topic"), batch_size=batch_size)
    hourly_table = workspace.table("hourly_audience")
    visits = follow(spark, data_dir, "user_connections", batch_size)
    publish_visits(
        visits, topic, StreamRun(workspace.path("publisher"))
    ).awaitTermination()
    tables = workspace.table("visits"), hourly_table, workspace.table("quarantine")
    load_visit_messages(
        topic.subscribe(spark), *tables, run, "month"
    ).awaitTermination()
    return read_period_table(spark, hourly_table)
