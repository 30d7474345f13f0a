"""As-of and lookback joins between rows and earlier events with the same key.

A range join produces every matching pair, which is quadratic for a hot key. These operators instead
union query rows and events into one timeline and compute the results with window functions.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import or_zero
from coursetally.functions.times import time_bucket
from coursetally.operators.evaluation import truncate_lineage
from coursetally.operators.joins import null_safe_join
from coursetally.operators.skew import (
    KeyedWindowOps,
    SharedSortWindowOps,
    apply_with_skew_handling,
)


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_time: str,
    reach: timedelta,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    Events more than `reach` earlier are ignored, and null keys or timestamps never match. Unmatched
    rows get nulls. Timestamp ties are broken by the remaining event columns, ascending, nulls last.
    """
    value_cols = [name for name in events_df.columns if name not in (*on, event_time)]
    queries_df = df.select(
        *on, F.col(row_time).alias("_at"), F.struct(*df.columns).alias("_row")
    )
    timeline_df = (
        events_df.filter(all_not_null(*on, event_time))
        .select(
            *on,
            F.col(event_time).alias("_at"),
            F.struct(event_time, *value_cols).alias("_event"),
        )
        .unionByName(queries_df, allowMissingColumns=True)
    )
    # For equal timestamps, sort the preferred event last among the events, followed by the query rows.
    order_by = [
        "_at",
        F.col("_event").isNull(),
        *(F.desc_nulls_first(f"_event.{name}") for name in value_cols),
    ]
    in_lookback = F.col("_at") - F.col("_latest")[event_time] <= F.lit(reach)

    def attach_latest_event(
        entries_df: DataFrame, window_ops: KeyedWindowOps
    ) -> DataFrame:
        return (
            window_ops.with_previous(entries_df, "_event", order_by, "_latest")
            .filter(all_not_null("_row"))
            .withColumn("_latest", F.when(in_lookback, F.col("_latest")))
            .select("_row.*", "_latest.*")
        )

    return apply_with_skew_handling(timeline_df, on, attach_latest_event)


def join_recent_events(
    df: DataFrame,
    events_df: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_time: str,
    reach: timedelta,
) -> DataFrame:
    """Return rows that have events with the same key in the inclusive window [row_time - reach, row_time].

    Adds `n_events` (the number of distinct event timestamps in the window), `first_event` and
    `last_event`. With time buckets of width `reach`, a window covers the tail of one bucket and the
    head of the next, so each row queries two buckets. Even a single bucket for a single key may be
    too large for one task.
    """
    df = df.filter(all_not_null(*on, row_time))
    events_df = events_df.filter(all_not_null(*on, event_time))
    window_bounds = F.stack(
        F.lit(2), F.col(row_time) - F.lit(reach), F.lit(-1), row_time, F.lit(1)
    )
    timeline_df = truncate_lineage(
        events_df.select(*on, F.col(event_time).alias("_at"), F.lit(0).alias("_side"))
        .union(df.select(*on, window_bounds))
        .withColumn("_cell", time_bucket("_at", reach))
    )
    side, ts = F.col("_side"), F.col("_at")
    event_ts = F.when(side == 0, ts)
    is_first_occurrence = (side == 0) & ~ts.eqNullSafe(F.col("_earlier"))

    def compute_boundary_stats(
        entries_df: DataFrame, window_ops: KeyedWindowOps
    ) -> DataFrame:
        if window_ops.sliced:
            # Duplicates do not affect the result, but would go through every distributed sort.
            entries_df = entries_df.distinct()
        else:
            window_ops = SharedSortWindowOps(window_ops.key)
            entries_df = window_ops.with_key_hash(entries_df)
        entries_df = window_ops.with_previous(
            entries_df, event_ts, [ts, side], "_earlier"
        )
        entries_df = entries_df.withColumn("_counts", is_first_occurrence.cast("int"))
        entries_df = window_ops.with_running_total(
            entries_df, "_counts", [ts, side], "_n_before"
        ).drop("_counts")
        bounds_df = _with_bucket_event_stats(
            entries_df.withColumn("_event", event_ts), window_ops
        ).filter(side != 0)
        return bounds_df.select(
            *on,
            ts,
            side,
            "_n_before",
            "_earlier",
            "_later",
            "_n_all",
            "_first",
            "_last",
        )

    def select_by_side(head_value: Column, tail_value: Column) -> Column:
        return F.when(side > 0, head_value).otherwise(tail_value)

    event_count = select_by_side(
        F.col("_n_before"), F.col("_n_all") - F.col("_n_before")
    )
    # Rows with the same key and timestamp have identical counts, so use max to count each side once.
    head_count, tail_count = (
        or_zero(F.max(F.when(side == bound, event_count))) for bound in (1, -1)
    )
    stats_df = (
        apply_with_skew_handling(timeline_df, ["_cell", *on], compute_boundary_stats)
        .filter(event_count > 0)
        .groupBy(*on, select_by_side(ts, ts + F.lit(reach)).alias(row_time))
        .agg(
            (head_count + tail_count).alias("n_events"),
            F.min(select_by_side(F.col("_first"), F.col("_later"))).alias(
                "first_event"
            ),
            F.max(select_by_side(F.col("_earlier"), F.col("_last"))).alias(
                "last_event"
            ),
        )
    )
    return null_safe_join(df, stats_df, [row_time, *on])


def _with_bucket_event_stats(
    entries_df: DataFrame, window_ops: KeyedWindowOps
) -> DataFrame:
    """Add each entry's next event time, plus its bucket's event count and first and last event times."""
    agg_exprs = {
        "_n_all": F.max("_n_before"),
        "_first": F.min("_event"),
        "_last": F.max("_event"),
    }
    if window_ops.sliced:
        entries_df = window_ops.with_previous(
            entries_df, "_event", [F.desc("_at"), F.desc("_side")], "_later"
        )
        stats_df = entries_df.groupBy(*window_ops.key).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return null_safe_join(entries_df, stats_df, window_ops.key)
    # A non-skewed bucket is already in a single partition and sorted in this order.
    ordered_window = SharedSortWindowOps(window_ops.key).window(["_at", "_side"])
    bucket_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats_cols = {name: expr.over(bucket_window) for name, expr in agg_exprs.items()}
    return entries_df.withColumns(
        {
            "_later": F.expr("lead(_event) IGNORE NULLS").over(ordered_window),
            **stats_cols,
        }
    )
