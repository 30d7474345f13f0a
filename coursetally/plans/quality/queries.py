"""Data-quality queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.functions.times import timestamp_ntz_literal
from coursetally.plans.quality import constraints, feeds
from coursetally.plans.staging.events import decode_events, filter_valid_events
from coursetally.report_dates import REPORT_MONTH
from coursetally.schemas import ORDERS_SCHEMA, REQUIRED_SALE_FIELDS, VISIT_TEXT_LIMITS
from coursetally.sources.csv_lines import filter_data_lines
from coursetally.sources.datasets import load


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids, distinguishing exact duplicates from conflicting versions."""
    return constraints.count_duplicate_key_versions(
        load(spark, data_dir, "course_orders"), "order_id"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments with a null order id, course or price."""
    return constraints.count_nulls(
        load(spark, data_dir, "course_orders"), REQUIRED_SALE_FIELDS
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and values that violate the declared schema in each payment file."""
    return constraints.count_schema_violations(
        filter_data_lines(load(spark, data_dir, "order_csv_lines")), ORDERS_SCHEMA
    )


def check_load_constraints(
    spark: SparkSession, data_dir: str, received_from: date = REPORT_MONTH
) -> DataFrame:
    """Find violations that would block appending visits received since `received_from` to earlier ones."""
    visits = load(spark, data_dir, "user_connections")
    is_stored = F.col("received_at") < timestamp_ntz_literal(received_from)
    return constraints.find_load_violations(
        visits.filter(~is_stored),
        visits.filter(is_stored),
        "connection_id",
        VISIT_TEXT_LIMITS,
    )


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the nightly batch and the event stream."""
    events = filter_valid_events(decode_events(load(spark, data_dir, "sale_messages")))
    return feeds.reconcile(load(spark, data_dir, "course_orders"), events)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment and visit arrival delays in days, to size the refresh lookback window."""
    orders = load(spark, data_dir, "course_orders")
    return feeds.summarise_late_arrivals(
        orders, load(spark, data_dir, "user_connections")
    )


def message_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of sale events to detect schema drift before it breaks staging."""
    return feeds.profile_json_keys(load(spark, data_dir, "sale_messages"))
