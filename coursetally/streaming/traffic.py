"""Streaming traffic aggregates: hourly visits, finalized hourly visits per device, and trending pages."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import or_zero
from coursetally.functions.times import (
    HOUR,
    time_bucket_start,
    hour_start,
    time_bucket,
    timestamp_ntz_literal,
)
from coursetally.operators.evaluation import truncate_lineage, materialize
from coursetally.operators.sizing import repartition_by_size
from coursetally.schemas import DEVICE_HOURS_SCHEMA
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Grain, Partitioning, PeriodTable
from coursetally.sources.versions import VersionedTable
from coursetally.streaming.runner import Batch, StreamRun

QUARTER_HOUR = timedelta(minutes=15)

_HOURLY_PARTITIONING = Partitioning("hour_start", "month")
_CLOSED_UP_TO = "closed_up_to"
_DUE_UP_TO = "due_up_to"
_ROWS_SEEN = "rows_seen"
_PERIODS_PER_BLOCK = 24


def maintain_hourly_traffic(
    visits: DataFrame, table: str, run: StreamRun, grain: Grain = "month"
) -> StreamingQuery:
    """Upsert visit counts per clock hour. A visit updates its hour no matter how late it arrives.

    No watermark is used, because the state is only one count per hour.
    """
    hourly_counts = (
        visits.filter(all_not_null("visit_time"))
        .groupBy(F.window("visit_time", "1 hour"))
        .agg(F.count("*").alias("total_visits"))
        .select(F.col("window.start").alias("hour_start"), "total_visits")
    )

    def upsert_batch(batch: Batch) -> None:
        partitioning = Partitioning("hour_start", grain, small=True)
        PeriodTable(batch.spark, table, partitioning, hourly_counts.schema).upsert(
            batch.rows, ["hour_start"]
        )

    return run.each_batch(hourly_counts, upsert_batch)


def publish_closed_hours(
    visits: DataFrame,
    table: str,
    quarantine: str,
    run: StreamRun,
    allowed_lateness: timedelta = HOUR,
    backlog: int = 0,
) -> StreamingQuery:
    """Append each hour's final visit counts per device once, `allowed_lateness` after the hour ends.

    The watermark is derived from `received_at`. The first `backlog` rows, which were stored before
    the stream started, may arrive in any order and in any batches: the watermark does not advance
    until all of them are processed. Later rows must arrive in `received_at` order, as in a live feed.

    Counts for open hours are stored in `<table>_open`. Visits are quarantined as `untimed`, as `late`,
    or as `hour_closed` if a row after the backlog arrived out of order.
    """
    close_delay = HOUR + allowed_lateness

    def process_batch(batch: Batch) -> None:
        open_hours = PeriodTable(
            batch.spark,
            f"{table}_open",
            _HOURLY_PARTITIONING,
            create_as=DEVICE_HOURS_SCHEMA,
        )
        if batch.is_applied_to(open_hours):
            return
        prev_watermark = datetime.fromisoformat(
            open_hours.marks.get(_CLOSED_UP_TO, str(datetime.min))
        )
        flagged_visits = batch.rows.withColumn(
            "reason", _get_rejection_reason(close_delay, prev_watermark)
        )
        BatchPartitionedTable(quarantine).store(
            flagged_visits.filter(all_not_null("reason")), batch.label
        )

        # Group quarantined visits under a null hour, because they also advance the watermark.
        valid_hour = F.when(F.col("reason").isNull(), hour_start("visit_time")).alias(
            "hour_start"
        )
        batch_counts = flagged_visits.groupBy(valid_hour, "device").agg(
            F.count("*").alias("total_visits"), F.max("received_at").alias("latest")
        )
        batch_counts = truncate_lineage(batch_counts)
        max_received_at, rows_seen = batch_counts.agg(
            F.max("latest"), or_zero(F.sum("total_visits"))
        ).first()
        rows_seen += int(open_hours.marks.get(_ROWS_SEEN, 0))
        pending_watermark = datetime.fromisoformat(
            open_hours.marks.get(_DUE_UP_TO, str(datetime.min))
        )
        pending_watermark = (
            max(pending_watermark + close_delay, max_received_at or datetime.min)
            - close_delay
        )
        watermark = (
            max(prev_watermark, pending_watermark)
            if rows_seen >= backlog
            else prev_watermark
        )
        progress = {
            _CLOSED_UP_TO: str(watermark),
            _DUE_UP_TO: str(pending_watermark),
            _ROWS_SEEN: str(rows_seen),
        }

        counts = (
            batch_counts.filter(all_not_null("hour_start"))
            .drop("latest")
            .union(open_hours.read())
            .groupBy("hour_start", "device")
            .agg(F.sum("total_visits").alias("total_visits"))
        )
        is_closed = F.col("hour_start") <= timestamp_ntz_literal(watermark)
        BatchPartitionedTable(table).store(counts.filter(is_closed), batch.label)
        open_hours.replace_all(counts.filter(~is_closed), {**batch.marks, **progress})

    return run.each_batch(
        visits,
        process_batch,
        cache=False,
        logs=[BatchPartitionedTable(table), BatchPartitionedTable(quarantine)],
    )


def _get_rejection_reason(close_delay: timedelta, watermark: datetime) -> Column:
    visit_hour = hour_start("visit_time")
    return (
        F.when(F.col("visit_time").isNull(), "untimed")
        .when(F.col("received_at") >= visit_hour + F.lit(close_delay), "late")
        .when(visit_hour <= timestamp_ntz_literal(watermark), "hour_closed")
    )


def close_open_hours(spark: SparkSession, table: str) -> None:
    """Publish the hours that `publish_closed_hours` left open. Call this after that stream has stopped."""
    open_hours = PeriodTable(spark, f"{table}_open", _HOURLY_PARTITIONING)
    pending_counts = open_hours.read()
    (last_hour,) = pending_counts.agg(F.max("hour_start")).first()
    if last_hour is not None:
        BatchPartitionedTable(table).store(pending_counts, f"end-{last_hour:%Y%m%dT%H}")
        open_hours.replace_all(
            pending_counts.filter("false"), {_CLOSED_UP_TO: str(last_hour)}
        )


def _explode_sliding_windows(
    df: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Emit each row once per sliding window containing its step, excluding windows that start before year 1."""
    window_starts = F.array(
        *(
            F.col("step_start") - F.lit(offset * step)
            for offset in range(length // step)
        )
    )
    exploded = df.withColumn("period_start", F.explode(window_starts))
    return exploded.filter(F.col("period_start") >= timestamp_ntz_literal(datetime.min))


def _sum_page_views(df: DataFrame, time_col: str) -> DataFrame:
    return df.groupBy(time_col, "viewed_page").agg(F.sum("n_views").alias("n_views"))


def _aggregate_window_views(
    step_counts: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Sum `n_views` per page and sliding window, keeping task sizes bounded.

    Counts are shuffled by time block and page before being exploded into windows. Counts at the start
    of a block are also replicated to the previous block. Range partitioning on these keys gives each
    task few windows, so a top-k ranking can prune most pages locally, while skewed blocks are still split.
    """
    block_width = _PERIODS_PER_BLOCK * length
    first_window_start = F.col("step_start") - F.lit(length - step)
    blocks = F.sequence(
        time_bucket(first_window_start, block_width),
        time_bucket("step_start", block_width),
    )
    bucketed = step_counts.withColumn("block", F.explode(blocks))
    n_rows = step_counts.count() * (length // step)
    return (
        _explode_sliding_windows(
            repartition_by_size(
                bucketed, ["block", "viewed_page"], n_rows, in_ranges=True
            ),
            length,
            step,
        )
        .filter(time_bucket("period_start", block_width) == F.col("block"))
        .groupBy("block", "period_start", "viewed_page")
        .agg(F.sum("n_views").alias("n_views"))
        .drop("block")
    )


def maintain_trending_pages(
    visits: DataFrame,
    table: str,
    run: StreamRun,
    grain: Grain = "day",
    k: int = 3,
    length: timedelta = HOUR,
    step: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Maintain the top `k` pages by views for each window of `length`, sliding by `step`.

    Late visits can raise any page's rank, so each batch appends its counts per step and page to
    `<table>_counts` and re-ranks only the windows containing its steps. A window cannot start before
    year 1; visits excluded from a window for that reason are recorded in `<table>_cut_short`.
    """
    if length % step:
        raise ValueError(
            f"A period of {length} is not a whole number of steps of {step}"
        )
    partitioning = Partitioning("step_start", grain)
    counts_table = BatchPartitionedTable(
        f"{table}_counts",
        partitioning,
        condense=lambda df: _sum_page_views(df, "step_start"),
    )
    ranking_table = VersionedTable(
        table, Partitioning("period_start", grain), ["period_start", "position"]
    )
    underflow_table = BatchPartitionedTable(f"{table}_cut_short")
    rank_spec = Window.partitionBy("period_start").orderBy(
        F.desc("n_views"), "viewed_page"
    )

    def update_rankings(batch: Batch) -> None:
        counts_table.store(
            _sum_page_views(batch.rows.withColumn("n_views", F.lit(1)), "step_start"),
            batch.label,
        )
        batch_steps = (
            counts_table.read_delivery(batch.spark, batch.label)
            .select("step_start")
            .distinct()
        )
        affected_windows = materialize(
            _explode_sliding_windows(batch_steps, length, step)
            .select("period_start")
            .distinct()
        )
        periods = ranking_table.partitioning.periods_in(affected_windows)
        if date.min in periods:
            underflow_visits = batch.rows.filter(
                F.col("visit_time")
                < timestamp_ntz_literal(datetime.min + length - step)
            )
            underflow_table.store(
                underflow_visits.withColumn("reason", F.lit("period_before_year_1")),
                batch.label,
            )

        step_starts = F.array(
            *(
                F.col("period_start") + F.lit(offset * step)
                for offset in range(length // step)
            )
        )
        required_steps = affected_windows.select(
            F.explode(step_starts).alias("step_start")
        ).distinct()
        stored_counts = counts_table.read(
            batch.spark, partitioning.widen(periods, after=length)
        )
        step_counts = stored_counts.join(required_steps, "step_start", "semi")
        # Inner join `affected_windows`: Spark would push a semi join below the ranking and shuffle every page.
        ranked = (
            _aggregate_window_views(step_counts, length, step)
            .withColumn("position", F.row_number().over(rank_spec))
            .filter(F.col("position") <= k)
            .join(affected_windows, "period_start")
            .select("period_start", "position", "viewed_page", "n_views")
        )
        ranking_table.create(batch.spark, ranked.schema)
        ranking_table.write(ranked, batch.label, batch.number)

    page_views = visits.filter(all_not_null("visit_time", "viewed_page")).select(
        "visit_time",
        "viewed_page",
        time_bucket_start(time_bucket("visit_time", step), step).alias("step_start"),
    )
    return run.each_batch(
        page_views,
        update_rankings,
        cache=False,
        logs=[counts_table, ranking_table.log, underflow_table],
    )
