"""Traffic queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coursetally.plans.traffic import audience, hours
from coursetally.report_dates import REPORT_DATE, REPORT_START
from coursetally.sources.datasets import load


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "user_connections")


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by hour of day."""
    return hours.aggregate_hourly_traffic(_load_visits(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by visit count, highest first."""
    return hours.rank_hours(
        hourly_traffic(spark, data_dir), "total_visits", "visit_hour"
    )


def hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct users by hour of day."""
    return hours.aggregate_hourly_audience(_load_visits(spark, data_dir))


def peak_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct users by hour of day, ranked by views descending."""
    return hours.rank_hours(
        hourly_audience(spark, data_dir), "total_views", "connection_hour"
    )


def hourly_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's view count and share by hour of day."""
    return hours.compute_device_split(_load_visits(spark, data_dir))


def peak_and_trough_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours of day with the most and fewest visits."""
    return hours.find_peak_and_trough_hours(_load_visits(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by weekday and hour of day."""
    return hours.build_weekly_heatmap(_load_visits(spark, data_dir))


def course_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours of day with the most and fewest views for each course."""
    return hours.find_course_peak_hours(
        _load_visits(spark, data_dir), load(spark, data_dir, "course_catalog")
    )


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Flag hourly traffic spikes and drops, including outages."""
    return hours.detect_traffic_anomalies(_load_visits(spark, data_dir), start, end)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and exact daily, weekly and monthly active users for each day with visits."""
    return audience.count_active_users(_load_visits(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return audience.compute_weekly_retention(_load_visits(spark, data_dir))


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent users for capacity planning."""
    return audience.compute_peak_concurrency(_load_visits(spark, data_dir))
