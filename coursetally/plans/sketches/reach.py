"""Distinct user estimates from HyperLogLog sketches, which can be merged without rescanning visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import or_zero
from coursetally.functions.times import day_of, month_start
from coursetally.plans.journeys.conversion import get_course_views

# 2^13 registers: at most about 8 KB per sketch, with a standard error near 1.1%.
SKETCH_BITS = 13


def _user_sketch() -> Column:
    # Ids are hashed first because the sketch would ignore an empty string.
    user_hash = F.when(all_not_null("user_id"), F.xxhash64("user_id"))
    return F.hll_sketch_agg(user_hash, SKETCH_BITS)


def estimate_monthly_hour_audience(visits: DataFrame) -> DataFrame:
    """Return exact view counts and estimated distinct users per month and hour of day."""
    return (
        visits.filter(all_not_null("visit_time"))
        .groupBy(
            month_start("visit_time").alias("month_start"),
            F.hour("visit_time").alias("connection_hour"),
        )
        .agg(
            F.count("connection_id").alias("total_views"),
            or_zero(F.hll_sketch_estimate(_user_sketch())).alias("approx_users"),
        )
    )


def build_daily_audience_sketches(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count views and build a `viewers` sketch per catalog course and `view_date`."""
    return (
        get_course_views(visits, catalog)
        .groupBy("course_id", day_of("visit_time").alias("view_date"))
        .agg(F.count("*").alias("n_views"), _user_sketch().alias("viewers"))
    )


def estimate_course_reach(sketches: DataFrame) -> DataFrame:
    """Return each course's views and estimated viewers per month and over all time (`period` 'all')."""
    month = F.substring(F.col("view_date").cast("string"), 1, len("yyyy-MM"))
    return (
        sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("course_id", "period")
        .agg(
            F.sum("n_views").alias("n_views"),
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"),
        )
    )
