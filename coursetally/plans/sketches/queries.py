"""Approximate queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetally.plans.sketches import distributions, reach
from coursetally.sources.datasets import load


def approx_hourly_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per month and hour of day."""
    return reach.estimate_monthly_hour_audience(
        load(spark, data_dir, "user_connections")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of the prices paid for each course."""
    return distributions.compute_price_quantiles(load(spark, data_dir, "course_orders"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and pages that dominate traffic and may skew the hourly reports."""
    return distributions.find_heavy_hitters(load(spark, data_dir, "user_connections"))
