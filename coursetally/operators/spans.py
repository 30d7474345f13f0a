"""Build per-key time spans from events, merge them across gaps, and compute concurrency.

A span is a row with a key, `span_start` and `span_end`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.times import time_bucket_start, time_bucket


def aggregate_bucket_spans(
    events: DataFrame, key: str, time_col: str, bucket_width: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and time bucket (`cell`), with its `n_events`.

    Rows per key are then bounded by the number of buckets regardless of event volume, which makes
    it safe to partition a window by the key.
    """
    return events.groupBy(key, time_bucket(time_col, bucket_width).alias("cell")).agg(
        F.min(time_col).alias("span_start"),
        F.max(time_col).alias("span_end"),
        F.count("*").alias("n_events"),
    )


def with_session_number(spans: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Add `chain_no`, a 1-based session number per key that increments after each gap over `max_gap`."""
    key_window = Window.partitionBy(key).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start_flag = F.when(
        F.col("span_start") - max_previous_end <= F.lit(max_gap), 0
    ).otherwise(1)
    return (
        spans.withColumn("_breaks", session_start_flag)
        .withColumn("chain_no", F.sum("_breaks").over(key_window))
        .drop("_breaks")
    )


def merge_spans(spans: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart, summing `n_events`."""
    return (
        with_session_number(spans, key, max_gap)
        .groupBy(key, "chain_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("chain_no")
    )


def compute_concurrency(
    events: DataFrame, key: str, time_col: str, timeout: timedelta
) -> DataFrame:
    """Count the active keys (`level`) as of each `instant`, omitting zero counts.

    A key is active for `timeout` after each of its events (end-exclusive). Active spans are split at
    time bucket boundaries so that the sweep line runs on each bucket independently. Every boundary
    with an active key gets a row, including midnight if `timeout` divides a day evenly.
    """
    next_start = F.lead("span_start").over(Window.partitionBy(key).orderBy("cell"))
    active_spans = aggregate_bucket_spans(events, key, time_col, timeout).select(
        "cell",
        "span_start",
        F.least(F.col("span_end") + F.lit(timeout), next_start).alias("span_end"),
        time_bucket_start(F.col("cell") + 1, timeout).alias("_border"),
    )

    # An active span lasts at least to the end of its bucket, and ends before the next bucket does.
    def build_delta(bucket_offset: int, instant_col: str, delta: int):
        bucket = (F.col("cell") + bucket_offset).alias("cell")
        return F.struct(
            bucket, F.col(instant_col).alias("instant"), F.lit(delta).alias("_change")
        )

    deltas = F.array(
        build_delta(0, "span_start", 1),
        build_delta(1, "_border", 1),
        build_delta(1, "span_end", -1),
    )
    bucket_window = Window.partitionBy("cell").orderBy("instant")
    return (
        active_spans.select(F.inline(deltas))
        .groupBy("cell", "instant")
        .agg(F.sum("_change").alias("_change"))
        .select("instant", F.sum("_change").over(bucket_window).alias("level"))
        .filter(F.col("level") > 0)
    )
