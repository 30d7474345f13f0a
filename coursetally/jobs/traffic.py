"""Refresh the traffic tables incrementally, one batch of visits at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.times import day_of, hour_start, in_dates, in_date_range
from coursetally.plans.sketches.reach import (
    estimate_course_reach,
    build_daily_audience_sketches,
)
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Partitioning, PeriodTable
from coursetally.sources.warehouse import read_table

BY_DAY = Partitioning("hour_start", "day", small=True)


def refresh_hourly_traffic(
    visits: DataFrame, batch_id: str, hourly_table: str, visitors_table: str
) -> None:
    """Merge one batch of visits into the table of hourly views and distinct users.

    Distinct counts are not additive across batches, so `visitors_table` stores views per user and
    hour, and the days affected by the batch are recomputed from it. Reprocessing a batch with the
    same `batch_id` is idempotent.
    """
    spark = visits.sparkSession
    visitor_log = BatchPartitionedTable(
        visitors_table, Partitioning("hour_start", "month")
    )
    hourly_user_views = (
        visits.filter(all_not_null("visit_time"))
        .groupBy(hour_start("visit_time").alias("hour_start"), "user_id")
        .agg(F.count("connection_id").alias("views"))
    )
    visitor_log.store(hourly_user_views, batch_id)

    affected_days = BY_DAY.periods_in(visitor_log.read_delivery(spark, batch_id))
    affected_df = visitor_log.read(spark, {day.replace(day=1) for day in affected_days})
    if affected_days:
        affected_df = affected_df.filter(
            in_date_range("hour_start", min(affected_days), max(affected_days))
        )
    hourly_totals = (
        affected_df.filter(in_dates(day_of("hour_start"), affected_days))
        .groupBy("hour_start")
        .agg(
            F.sum("views").alias("total_views"),
            F.count_distinct("user_id").alias("unique_users"),
        )
    )
    PeriodTable(spark, hourly_table, BY_DAY, create_as=hourly_totals.schema).overwrite(
        hourly_totals
    )


def store_audience_sketches(
    visits: DataFrame, catalog: DataFrame, batch_id: str, table: str
) -> None:
    """Store one batch of visits as a bounded-size sketch per course and day."""
    sketch_table = BatchPartitionedTable(table, Partitioning("view_date", "month"))
    sketch_table.store(build_daily_audience_sketches(visits, catalog), batch_id)


def read_course_reach(spark: SparkSession, table: str) -> DataFrame:
    """Estimate each course's monthly and all-time reach using only the stored sketches."""
    return estimate_course_reach(read_table(spark, table))
