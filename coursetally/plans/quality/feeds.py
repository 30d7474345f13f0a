"""Feed-level checks: batch/stream reconciliation, late-arriving data and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions import json_text
from coursetally.functions.columns import all_not_null
from coursetally.functions.money import safe_divide
from coursetally.functions.times import day_of
from coursetally.plans.staging.events import PUBLISHED_FIELDS


def reconcile(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Return the orders whose distinct versions differ between the two feeds, ignoring duplicates."""
    combined = batch.select(*PUBLISHED_FIELDS, F.lit(True).alias("in_batch")).union(
        stream.select(*PUBLISHED_FIELDS, F.lit(False))
    )
    versions = (
        combined.filter(all_not_null("order_id"))
        .groupBy(*PUBLISHED_FIELDS)
        .agg(
            F.count_if("in_batch").alias("batch_rows"),
            F.count_if(~F.col("in_batch")).alias("stream_rows"),
        )
    )
    orders = versions.groupBy("order_id").agg(
        F.max(F.least("batch_rows", "stream_rows") == 0).alias("disagrees"),
        F.sum("batch_rows").alias("batch_rows"),
        F.sum("stream_rows").alias("stream_rows"),
    )
    finding = (
        F.when(F.col("stream_rows") == 0, "batch_only")
        .when(F.col("batch_rows") == 0, "stream_only")
        .otherwise("different")
    )
    return orders.filter("disagrees").select(
        "order_id", finding.alias("finding"), "batch_rows", "stream_rows"
    )


def _count_arrival_delays(
    df: DataFrame, feed: str, event_time_col: str, arrival_time_col: str
) -> DataFrame:
    """Count rows by arrival delay in calendar days."""
    delay = F.datediff(day_of(arrival_time_col), day_of(event_time_col)).alias(
        "delay_days"
    )
    return (
        df.filter(all_not_null(event_time_col, arrival_time_col))
        .groupBy(F.lit(feed).alias("feed"), delay)
        .agg(F.count("*").alias("n_rows"))
    )


def summarise_late_arrivals(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each feed's arrival delay distribution, with the cumulative share of rows at each delay."""
    delays = _count_arrival_delays(orders, "orders", "sale_date", "created_at").union(
        _count_arrival_delays(visits, "connections", "visit_time", "received_at")
    )
    window = Window.partitionBy("feed")
    share = safe_divide(
        F.sum("n_rows").over(window.orderBy("delay_days")), F.sum("n_rows").over(window)
    )
    return delays.withColumn("cumulative_share", share)


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per top-level key and JSON type in parseable messages.

    Messages are first grouped by their normalized JSON, so that each structure is parsed only once.
    """
    normalized_json = json_text.normalize_json_values(F.col("text")).alias("outline")
    return (
        messages.withColumn("text", json_text.decode_utf8(F.col("payload")))
        .groupBy(normalized_json)
        .agg(
            F.count("*").alias("n_messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select("*", F.inline(json_text.infer_member_types(F.col("outline"))))
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
