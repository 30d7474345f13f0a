"""Journey queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetally.plans.journeys import actions, conversion, sessions
from coursetally.sources.datasets import load


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, with their length and their entry and exit pages."""
    return sessions.sessionize_visits(load(spark, data_dir, "user_connections"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the navigation graph."""
    return sessions.compute_page_importance(load(spark, data_dir, "user_connections"))


def course_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's daily views, sales and sales per view."""
    return conversion.compute_view_conversion(
        load(spark, data_dir, "user_connections"),
        load(spark, data_dir, "course_orders"),
        load(spark, data_dir, "course_catalog"),
    )


def hourly_sales_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits, sales and sales per visit by hour of day."""
    visits = load(spark, data_dir, "user_connections")
    return conversion.compute_hourly_conversion(
        visits, load(spark, data_dir, "course_orders")
    )


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days to first purchase for each monthly cohort of new visitors."""
    visits = load(spark, data_dir, "user_connections")
    return conversion.compute_first_purchase_delays(
        visits, load(spark, data_dir, "course_orders")
    )


def order_visit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the buyer's last view of the course in the preceding week."""
    return conversion.attribute_sales_to_last_view(
        load(spark, data_dir, "course_orders"),
        load(spark, data_dir, "user_connections"),
        load(spark, data_dir, "course_catalog"),
    )


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from login to banner click to purchase."""
    return actions.compute_banner_funnel(load(spark, data_dir, "activity_log"))


def activity_next_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and median elapsed time of transitions between event types."""
    return actions.count_action_transitions(load(spark, data_dir, "activity_log"))
