"""CLI entry points for jobs, taking a SparkSession, table names, paths and dates."""

from datetime import date, datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from coursetally.jobs import extracts, files, loads, marts, models, orders, traffic
from coursetally.plans.sales.mart import get_sales_trend
from coursetally.sources.csv_files import write_mart_csv
from coursetally.sources.datasets import max_files_per_trigger_option
from coursetally.sources.periods import Grain, Partitioning, PeriodTable
from coursetally.sources.topics import FolderTopic, KafkaTopic, Topic
from coursetally.sources.warehouse import CatalogTarget, JdbcTarget, Target, read_table
from coursetally.streaming import events as event_streams
from coursetally.streaming import journeys as journey_streams
from coursetally.streaming import live_mart
from coursetally.streaming import orders as order_streams
from coursetally.streaming import traffic as traffic_streams
from coursetally.streaming import visits as visit_streams
from coursetally.streaming.runner import StreamRun

# Spark configs with these prefixes, such as credentials, are passed to the connectors as options.
JDBC_CONF_PREFIX = "spark.coursetally.jdbc."
TOPIC_CONF_PREFIX = "spark.coursetally.topic."


def _get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    conf_items = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in conf_items
        if key.startswith(prefix)
    }


def resolve_topic(
    spark: SparkSession, uri: str, batch_size: int | None = None
) -> Topic:
    """Return a Kafka topic for `kafka://host:port/name`, or a directory-backed topic otherwise."""
    parsed_uri = urlsplit(uri)
    options = _get_conf_by_prefix(spark, TOPIC_CONF_PREFIX)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            parsed_uri.netloc, parsed_uri.path.strip("/"), options, batch_size
        )
    return FolderTopic(uri, options, batch_size)


def _resolve_target(spark: SparkSession, table: str, jdbc_url: str | None) -> Target:
    if jdbc_url:
        return JdbcTarget(jdbc_url, table, _get_conf_by_prefix(spark, JDBC_CONF_PREFIX))
    return CatalogTarget(table)


def _read_table_stream(spark: SparkSession, table: str, run: StreamRun) -> DataFrame:
    return spark.readStream.options(
        **max_files_per_trigger_option(run.batch_size)
    ).table(table)


def _read_topic_stream(spark: SparkSession, topic: str, run: StreamRun) -> DataFrame:
    return resolve_topic(spark, topic, run.batch_size).subscribe(spark)


def register(spark: SparkSession, path: str, table: str):
    """Register a Parquet directory as a catalog table so other commands can read it."""
    spark.catalog.createTable(table, path=path, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)


def trend(
    spark: SparkSession, mart: str, out: str, start: date, as_of: date | None = None
):
    """Write each course's revenue trend from the start date to the as-of date (default: today) as CSV."""
    write_mart_csv(
        get_sales_trend(marts.read_mart(spark, mart, since=start), start, as_of), out
    )


def export_mart(spark: SparkSession, mart: str, out: str):
    """Export the mart, partitioned by sale date."""
    marts.export_by_date(marts.read_mart(spark, mart), out)


def load_marts(spark: SparkSession, tables: list[str], jdbc_url: str | None = None):
    """Overwrite warehouse tables from mart CSV files, each specified as TABLE=PATH."""
    pairs = (entry.split("=", 1) for entry in tables)
    tables_by_file = {path: table for table, path in pairs}
    return loads.load_marts(
        spark, tables_by_file, lambda table: _resolve_target(spark, table, jdbc_url)
    )


def nightly_load(
    spark: SparkSession,
    source: str,
    landing: str,
    mart: str,
    popularity: str,
    serving_schema: str,
    jdbc_url: str | None = None,
    run_date: date | None = None,
):
    """Run the daily refresh and publish both marts to the dashboards' serving catalog or database."""

    def resolve_serving_target(table: str) -> Target:
        return _resolve_target(spark, f"{serving_schema}.{table}", jdbc_url)

    marts.refresh_and_serve(
        spark, source, landing, mart, popularity, resolve_serving_target, run_date
    )


def load_dashboard_sales(
    spark: SparkSession,
    source: str,
    catalog: str,
    table: str,
    rejects: str,
    start: date,
    end: date | None = None,
    jdbc_url: str | None = None,
):
    """Rebuild the dashboard's gap-filled sales table in the catalog or a JDBC database."""
    target = _resolve_target(spark, table, jdbc_url)
    loads.load_dense_sales(
        spark.table(source),
        spark.table(catalog),
        target,
        rejects,
        start,
        end or date.today(),
    )


def load_dashboard_visits(
    spark: SparkSession,
    source: str,
    table: str,
    rejects: str,
    jdbc_url: str | None = None,
):
    """Rebuild the dashboard's visits table in the catalog or a JDBC database."""
    loads.load_visits(
        spark.table(source), _resolve_target(spark, table, jdbc_url), rejects
    )


def append_activity(
    spark: SparkSession,
    inbox: str,
    log: str,
    rejects: str,
    insert_time: datetime | None = None,
):
    """Append pending actions to the activity log with sequential IDs."""
    loads.append_activity(spark.table(inbox), log, rejects, insert_time)


def store_orders(spark: SparkSession, source: str, table: str, grain: Grain = "month"):
    """Overwrite the warehouse payments table."""
    orders.store_orders(spark.table(source), table, grain)


def merge_changes(
    spark: SparkSession, changes: str, table: str, grain: Grain = "month"
):
    """Merge a change data capture (CDC) feed into the warehouse payments table."""
    orders.merge_order_changes(spark.table(changes), table, grain)


def apply_change_feed(
    spark: SparkSession, changes: str, table: str, mart: str, grain: Grain = "month"
):
    """Apply a CDC batch to both the payments table and its mart."""
    orders.apply_change_feed(spark.table(changes), table, mart, grain)


def compact(
    spark: SparkSession,
    table: str,
    dated_by: str,
    grain: Grain,
    rows_per_file: int = 1_000_000,
):
    """Compact small files in a table partitioned by the day or month of a column."""
    compacted_periods = PeriodTable(
        spark, table, Partitioning(dated_by, grain)
    ).compact(rows_per_file)
    return f"{len(compacted_periods)} {grain}(s) rewritten"


def refresh_traffic(
    spark: SparkSession, source: str, delivery: str, hourly: str, visitors: str
):
    """Merge a batch of visits, identified by `delivery`, into the hourly traffic table."""
    traffic.refresh_hourly_traffic(spark.table(source), delivery, hourly, visitors)


def store_sketches(
    spark: SparkSession, source: str, catalog: str, delivery: str, table: str
):
    """Store daily audience sketches per course for a batch of visits identified by `delivery`."""
    traffic.store_audience_sketches(
        spark.table(source), spark.table(catalog), delivery, table
    )


def publish_sales(spark: SparkSession, source: str, topic: str, run: StreamRun):
    """Publish every payment in a table to a topic."""
    return event_streams.publish_sales(
        _read_table_stream(spark, source, run), resolve_topic(spark, topic), run
    )


def publish_visits(spark: SparkSession, source: str, topic: str, run: StreamRun):
    """Publish every visit in a table to a topic."""
    return visit_streams.publish_visits(
        _read_table_stream(spark, source, run), resolve_topic(spark, topic), run
    )


def stream_visits(
    spark: SparkSession,
    topic: str,
    table: str,
    hourly: str,
    quarantine: str,
    run: StreamRun,
    grain: Grain = "day",
):
    """Load JSON visits into a typed table and maintain hourly views and distinct users per device."""
    messages = _read_topic_stream(spark, topic, run)
    return visit_streams.load_visit_messages(
        messages, table, hourly, quarantine, run, grain
    )


def stream_live_mart(
    spark: SparkSession, topic: str, mart: str, quarantine: str, run: StreamRun
):
    """Add sale events to a hybrid batch/streaming mart for days the nightly job has not yet finalized."""
    return live_mart.update_live_mart(
        _read_topic_stream(spark, topic, run), mart, quarantine, run
    )


def follow_orders(
    spark: SparkSession, topic: str, run: StreamRun, out: str | None = None
):
    """Stream the order and course of each sale event to the console or a Parquet directory."""
    sink = ("parquet", {"path": out}) if out else ("console", {"truncate": "false"})
    return event_streams.stream_orders_to_sink(
        _read_topic_stream(spark, topic, run), run, *sink
    )


def stream_events(
    spark: SparkSession, topic: str, table: str, quarantine: str, run: StreamRun
):
    """Append sale events to a typed staging table."""
    return event_streams.append_events(
        _read_topic_stream(spark, topic, run), table, quarantine, run
    )


def stream_distinct_events(
    spark: SparkSession,
    topic: str,
    table: str,
    quarantine: str,
    run: StreamRun,
    grain: Grain = "day",
):
    """Append sale events to a table, deduplicating redelivered events."""
    messages = _read_topic_stream(spark, topic, run)
    return event_streams.deduplicate_events(messages, table, quarantine, run, grain)


def stream_mart(
    spark: SparkSession, topic: str, mart: str, quarantine: str, run: StreamRun
):
    """Maintain the month-to-date mart from sale events."""
    return event_streams.maintain_mart(
        _read_topic_stream(spark, topic, run), mart, quarantine, run
    )


def stream_leaderboard(
    spark: SparkSession, topic: str, table: str, run: StreamRun, grain: Grain = "day"
):
    """Maintain the course leaderboard from sale events."""
    return order_streams.maintain_leaderboard(
        _read_topic_stream(spark, topic, run), table, run, grain
    )


def stream_orders(
    spark: SparkSession, source: str, table: str, run: StreamRun, grain: Grain = "day"
):
    """Maintain the current state of each order from a CDC table."""
    return order_streams.maintain_order_state(
        _read_table_stream(spark, source, run), table, run, grain
    )


def stream_traffic(spark: SparkSession, source: str, table: str, run: StreamRun):
    """Maintain visit counts per clock hour."""
    return traffic_streams.maintain_hourly_traffic(
        _read_table_stream(spark, source, run), table, run
    )


def stream_closed_hours(
    spark: SparkSession, source: str, table: str, quarantine: str, run: StreamRun
):
    """Publish visits per device once for each hourly window, one hour after the window ends."""
    visits = _read_table_stream(spark, source, run)
    backlog_count = read_table(spark, source).count()
    return traffic_streams.publish_closed_hours(
        visits, table, quarantine, run, backlog=backlog_count
    )


def stream_trending(
    spark: SparkSession, source: str, table: str, run: StreamRun, grain: Grain = "day"
):
    """Maintain the top three pages by views over a one-hour window that slides every 15 minutes."""
    return traffic_streams.maintain_trending_pages(
        _read_table_stream(spark, source, run), table, run, grain
    )


def stream_sessions(
    spark: SparkSession, source: str, table: str, run: StreamRun, grain: Grain = "day"
):
    """Sessionize each user's visits and maintain the sessions table."""
    return journey_streams.maintain_sessions(
        _read_table_stream(spark, source, run), table, run, grain
    )


def stream_matches(
    spark: SparkSession,
    visits: str,
    payments: str,
    catalog: str,
    table: str,
    run: StreamRun,
    grain: Grain = "day",
):
    """Maintain a table of purchases made within an hour of viewing the course."""
    return journey_streams.match_views_to_purchases(
        _read_table_stream(spark, visits, run),
        _read_table_stream(spark, payments, run),
        spark.table(catalog),
        table,
        run,
        grain,
    )


COMMANDS = [
    register,
    files.stage_sales_files,
    files.stage_visit_files,
    files.traffic_and_sales,
    files.course_analytics,
    files.load_new_sales_files,
    files.report_loaded_files,
    models.build_sales_models,
    marts.build_mart,
    marts.build_user_summary,
    marts.daily_refresh,
    nightly_load,
    marts.backfill_late_sales,
    marts.correct_mart,
    marts.audit_mart,
    extracts.extract_recorded_yesterday,
    trend,
    export_mart,
    load_marts,
    load_dashboard_sales,
    load_dashboard_visits,
    append_activity,
    store_orders,
    merge_changes,
    apply_change_feed,
    compact,
    refresh_traffic,
    store_sketches,
    traffic.read_course_reach,
    publish_sales,
    publish_visits,
    stream_visits,
    follow_orders,
    stream_events,
    stream_distinct_events,
    stream_mart,
    live_mart.start_live_mart,
    stream_live_mart,
    live_mart.close_day,
    stream_leaderboard,
    stream_orders,
    stream_traffic,
    stream_closed_hours,
    traffic_streams.close_open_hours,
    stream_trending,
    stream_sessions,
    stream_matches,
]
