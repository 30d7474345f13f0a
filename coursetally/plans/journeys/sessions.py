"""Visit sessionization and PageRank over page transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null, nulls_last_key
from coursetally.functions.times import time_bucket
from coursetally.operators.evaluation import truncate_lineage
from coursetally.operators.graph import page_rank
from coursetally.operators.joins import null_safe_join
from coursetally.operators.sequences import consecutive_pairs
from coursetally.operators.skew import split_hot_keys
from coursetally.operators.spans import aggregate_bucket_spans, with_session_number
from coursetally.plans.traffic.audience import filter_signed_in

SESSION_GAP = timedelta(minutes=30)


def sessionize_visits(visits: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's visits into sessions, with visit and page counts and entry and exit pages.

    An inactivity gap longer than `max_gap` starts a new session.
    """
    # Sort by user hash first, which is much faster than comparing ids with a common prefix.
    user_hash = F.xxhash64("user_id").alias("user_hash")
    user_visits = filter_signed_in(visits).select(
        user_hash, "user_id", "visit_time", "viewed_page"
    )
    regular, hot = split_hot_keys(user_visits, ["user_id"])
    sessions = _sessionize_regular_keys(regular, max_gap)
    return (
        sessions if hot is None else sessions.union(_sessionize_hot_keys(hot, max_gap))
    )


def _sessionize_regular_keys(visits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize in a single shuffle, processing each user's visits in one task."""
    user_window = Window.partitionBy("user_hash", "user_id").orderBy("visit_time")
    gap = F.col("visit_time") - F.lag("visit_time").over(user_window)
    flagged = visits.withColumn("starts", F.when(gap <= F.lit(max_gap), 0).otherwise(1))
    return _aggregate_sessions(
        flagged.withColumn("session_no", F.sum("starts").over(user_window))
    )


def _sessionize_hot_keys(visits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize users with arbitrarily many visits, such as shared accounts.

    A time bucket of width `max_gap` cannot contain a longer gap, so session numbers are computed
    over each user's buckets instead of individual visits.
    """
    buckets = with_session_number(
        aggregate_bucket_spans(visits, "user_id", "visit_time", max_gap),
        "user_id",
        max_gap,
    )
    sessionized = null_safe_join(
        visits.withColumn("cell", time_bucket("visit_time", max_gap)),
        buckets.select("user_id", "cell", F.col("chain_no").alias("session_no")),
        ["cell", "user_id"],
    )
    return _aggregate_sessions(sessionized)


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    session_keys = ["user_hash", "user_id", "session_no"]
    pages = sessionized.groupBy(*session_keys, "viewed_page").agg(
        F.min("visit_time").alias("first"),
        F.max("visit_time").alias("last"),
        F.count("*").alias("n"),
    )
    sessions = pages.groupBy(*session_keys).agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("n_visits"),
        F.count("viewed_page").alias("n_pages"),
        F.min(nulls_last_key("first", "viewed_page"))["viewed_page"].alias(
            "entry_page"
        ),
        F.max(nulls_last_key("last", "viewed_page"))["viewed_page"].alias("exit_page"),
    )
    return sessions.drop("user_hash")


def count_page_transitions(
    visits: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count direct transitions between different pages as (`source`, `target`, `weight`) edges."""
    views = filter_signed_in(visits).filter(all_not_null("viewed_page"))
    return (
        consecutive_pairs(views, "user_id", "visit_time", ["viewed_page"], max_gap)
        .select(
            F.col("earlier.viewed_page").alias("source"),
            F.col("later.viewed_page").alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_page_importance(visits: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's incoming and outgoing transition counts and its PageRank `score`."""
    transitions = truncate_lineage(count_page_transitions(visits))
    zero = F.lit(0)
    viewed_pages = (
        filter_signed_in(visits)
        .filter(all_not_null("viewed_page"))
        .select("viewed_page", zero, zero)
    )
    pages = truncate_lineage(
        viewed_pages.union(transitions.select("target", "weight", zero))
        .union(transitions.select("source", zero, "weight"))
        .toDF("node", "moves_in", "moves_out")
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    scored = pages.join(page_rank(pages, transitions, damping), "node")
    return scored.withColumnRenamed("node", "viewed_page")
