"""Streaming sessionization and view-to-purchase attribution."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursetally.functions.columns import all_not_null
from coursetally.functions.times import DAY, HOUR, timestamp_ntz_literal
from coursetally.operators.evaluation import materialize
from coursetally.operators.joins import null_safe_join
from coursetally.operators.spans import aggregate_bucket_spans, merge_spans
from coursetally.plans.journeys.conversion import (
    PURCHASE_KEY,
    get_course_views,
    find_purchases_after_view,
    get_purchases,
)
from coursetally.plans.journeys.sessions import SESSION_GAP
from coursetally.plans.traffic.audience import filter_signed_in
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Grain, Partitioning
from coursetally.sources.versions import VersionedTable
from coursetally.streaming.runner import Batch, StreamRun

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "n_visits"]

_VIEW_PURCHASE_JOIN_KEY = ["user_id", "course_id"]


def maintain_sessions(
    visits: DataFrame,
    table: str,
    run: StreamRun,
    grain: Grain = "day",
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each user's sessions, including open ones. A late visit may merge two sessions.

    Spark's `session_window` emits a session only after the watermark closes it, and drops late
    visits. Instead, each batch merges its visits with the same users' adjacent stored sessions and
    writes only those. Sessions are partitioned by end time, so a batch can prune those that
    expired before its first visit.
    """
    partitioning = Partitioning("session_end", grain)
    gap_interval = F.lit(gap)
    user_visits = filter_signed_in(visits).select("user_id", "visit_time")

    def build_spans(df: DataFrame) -> DataFrame:
        return aggregate_bucket_spans(df, "user_id", "visit_time", gap).drop("cell")

    sessions_table = VersionedTable(
        table, partitioning, ["user_id", "session_start", "session_end"]
    )
    sessions_table.create(
        visits.sparkSession, build_spans(user_visits).toDF(*SESSION_COLUMNS).schema
    )

    def merge_sessions(batch: Batch) -> None:
        first_period, max_visit_time = batch.rows.agg(
            partitioning.period_of(F.min("visit_time")), F.max("visit_time")
        ).first()
        if first_period is None:
            return
        lookback_start = min(partitioning.widen([first_period], before=gap))
        periods = [
            period
            for period in sessions_table.log.stored_periods(batch.spark)
            if period >= lookback_start
        ]
        user_time_bounds = batch.rows.groupBy("user_id").agg(
            (F.min("visit_time") - gap_interval).alias("earliest"),
            (F.max("visit_time") + gap_interval).alias("latest"),
        )
        candidate_sessions = materialize(
            sessions_table.find(
                user_time_bounds.select("user_id"), periods, without=batch.label
            )
            .filter(
                F.col("session_start")
                <= timestamp_ntz_literal(max_visit_time) + gap_interval
            )
            .join(user_time_bounds, "user_id")
            .filter("session_end >= earliest AND session_start <= latest")
            .select(SESSION_COLUMNS)
        )
        merged_sessions = merge_spans(
            build_spans(batch.rows).union(candidate_sessions), "user_id", gap
        ).toDF(*SESSION_COLUMNS)
        sessions_table.write(
            merged_sessions, batch.label, batch.number, deleted=candidate_sessions
        )

    return run.each_batch(user_visits, merge_sessions, logs=[sessions_table.log])


def match_views_to_purchases(
    visits: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    table: str,
    run: StreamRun,
    grain: Grain = "day",
    lookback: timedelta = HOUR,
) -> StreamingQuery:
    """Match purchases to course views within the `lookback` window. Either event may arrive first.

    A stream-stream join without a watermark would keep both streams in executor state indefinitely
    and emit every matching pair. Instead, the streams are appended to `<table>_views` and
    `<table>_purchases`, and each batch recomputes the matches for its own users and courses.
    """
    if lookback > DAY:
        raise ValueError("A view can reach at most one day ahead")
    view_partitioning = Partitioning("visit_time", grain)
    purchase_partitioning = Partitioning("created_at", grain)
    views_table = BatchPartitionedTable(f"{table}_views", view_partitioning)
    purchases_table = BatchPartitionedTable(f"{table}_purchases", purchase_partitioning)
    page_views = filter_signed_in(visits).select("user_id", "visit_time", "viewed_page")
    window_end = F.least(
        F.col("visit_time"), timestamp_ntz_literal(datetime.max - lookback)
    ) + F.lit(lookback)
    affected_times = F.explode(
        F.array(
            "created_at", "visit_time", F.when(all_not_null("visit_time"), window_end)
        )
    )
    matches_table = VersionedTable(table, purchase_partitioning, PURCHASE_KEY)

    def update_matches(batch: Batch) -> None:
        views = batch.rows.filter(all_not_null("visit_time")).select(
            *_VIEW_PURCHASE_JOIN_KEY, "visit_time"
        )
        purchases = batch.rows.filter(all_not_null("order_id")).select(PURCHASE_KEY)
        views_table.store(views, batch.label)
        purchases_table.store(purchases, batch.label)
        # The current batch is already cached, so read only earlier batches from the tables.
        if any(
            log.labels(batch.spark) - {batch.label}
            for log in (views_table, purchases_table)
        ):
            periods = purchase_partitioning.periods_in(batch.rows, affected_times) - {
                None
            }
            existing_purchases = purchases_table.read(
                batch.spark, periods, without=batch.label
            )
            affected_purchases = null_safe_join(
                existing_purchases,
                batch.rows.select(_VIEW_PURCHASE_JOIN_KEY).distinct(),
                _VIEW_PURCHASE_JOIN_KEY,
                "semi",
            )
            purchases = purchases.unionByName(materialize(affected_purchases))
            view_periods = view_partitioning.widen(periods, before=lookback)
            views = views.unionByName(
                views_table.read(batch.spark, view_periods, without=batch.label)
            )
        candidate_views = null_safe_join(
            views,
            purchases.select(_VIEW_PURCHASE_JOIN_KEY).distinct(),
            _VIEW_PURCHASE_JOIN_KEY,
            "semi",
        )
        matched_purchases = find_purchases_after_view(
            purchases, candidate_views, lookback
        )
        matches_table.create(batch.spark, matched_purchases.schema)
        matches_table.write(matched_purchases, batch.label, batch.number)

    views_and_purchases = get_course_views(page_views, catalog).unionByName(
        get_purchases(orders), allowMissingColumns=True
    )
    return run.each_batch(
        views_and_purchases,
        update_matches,
        logs=[views_table, purchases_table, matches_table.log],
    )
