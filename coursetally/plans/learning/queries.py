"""Machine learning queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coursetally.plans.learning import (
    accounts,
    forecasts,
    propensity,
    recommendations,
    segments,
)
from coursetally.plans.traffic.hours import rank_hours, aggregate_hourly_audience
from coursetally.report_dates import PREVIOUS_MONTH, REPORT_DATE, REPORT_MONTH
from coursetally.sources.datasets import load


def month_end_revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast each course's month-end revenue."""
    return forecasts.forecast_month_end_revenue(
        load(spark, data_dir, "course_orders"), as_of
    )


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = REPORT_MONTH
) -> DataFrame:
    """Forecast hourly visits over the next four weeks, for capacity and campaign planning."""
    return forecasts.forecast_hourly_traffic(
        load(spark, data_dir, "user_connections"), start
    )


def viewer_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by the time of day they study, such as commuting hours or late at night."""
    return segments.segment_by_time_of_day(load(spark, data_dir, "user_connections"))


def course_recommendations(
    spark: SparkSession, data_dir: str, before: date = PREVIOUS_MONTH
) -> DataFrame:
    """Return the top five course recommendations for each buyer."""
    return recommendations.recommend_courses(
        load(spark, data_dir, "course_orders"), before
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, start: date = REPORT_MONTH
) -> DataFrame:
    """Predict each visitor's probability of buying in the next month."""
    visits = load(spark, data_dir, "user_connections")
    return propensity.score_purchase_propensity(
        visits, load(spark, data_dir, "course_orders"), start
    )


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for automated or shared use, so that traffic reports can exclude outliers."""
    visits = load(spark, data_dir, "user_connections")
    return accounts.score_accounts(visits, load(spark, data_dir, "activity_log"))


def regular_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak-hour report, excluding accounts that look automated or shared."""
    visits = load(spark, data_dir, "user_connections")
    regular_visits = accounts.exclude_unusual_accounts(
        visits, unusual_account_scores(spark, data_dir)
    )
    return rank_hours(
        aggregate_hourly_audience(regular_visits), "total_views", "connection_hour"
    )
