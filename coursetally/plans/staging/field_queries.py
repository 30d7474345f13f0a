"""Diagnostic queries that each show one staging conversion alongside its raw input.

Use them to debug a converted value without staging the whole table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursetally.functions.csv_text import split_fields, unquote
from coursetally.functions.formats import PARSERS
from coursetally.functions.identifiers import order_label, prefixed_id
from coursetally.functions.times import day_of, shift_timestamp, time_or_now
from coursetally.plans.staging.queries import TPCH_ORDERS
from coursetally.plans.staging.sales import with_year_and_month
from coursetally.plans.staging.visits import stage_visits
from coursetally.report_dates import INSERT_TIME
from coursetally.schemas import ORDERS_SCHEMA, VISITS_SCHEMA
from coursetally.sources.csv_lines import filter_data_lines
from coursetally.sources.datasets import load

NIGHTLY_RUN_HOUR = 3


def _extract_csv_field(lines: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Extract one CSV field as raw `text` and as a typed value; both are null if the field count is wrong."""
    is_complete = F.size("fields") == len(schema)
    text = F.when(is_complete, unquote(F.get("fields", schema.names.index(name))))
    return (
        filter_data_lines(lines)
        .withColumn("fields", split_fields(F.col("line_text")))
        .select("file_name", "line_no", text.alias("text"))
        .withColumn(name, PARSERS[schema[name].dataType](F.col("text")))
    )


def delivered_visit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit times from the visit CSV files as raw text and parsed timestamps."""
    return _extract_csv_field(
        load(spark, data_dir, "connection_csv_lines"), VISITS_SCHEMA, "visit_time"
    )


def delivered_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale dates from the payment CSV files as raw text and parsed dates."""
    return _extract_csv_field(
        load(spark, data_dir, "order_csv_lines"), ORDERS_SCHEMA, "sale_date"
    )


def delivered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices from the payment CSV files as raw text and exact decimals."""
    return _extract_csv_field(
        load(spark, data_dir, "order_csv_lines"), ORDERS_SCHEMA, "price"
    )


def foreign_keys_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the external system's numeric order and customer keys to strings."""
    return load(spark, data_dir, "orders").select(
        F.col(TPCH_ORDERS.order_id).cast("string").alias("order_id"),
        F.col(TPCH_ORDERS.user_id).cast("string").alias("user_id"),
    )


def foreign_order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefixed ID and label for each external order."""
    order_id = prefixed_id(TPCH_ORDERS.order_prefix, TPCH_ORDERS.order_id)
    return load(spark, data_dir, "orders").select(
        order_id.alias("order_id"),
        order_label(order_id, TPCH_ORDERS.course_id).alias("label"),
    )


def sale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale year and month of each payment."""
    return with_year_and_month(
        load(spark, data_dir, "course_orders").select("order_id", "sale_date")
    )


def visit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day of each visit."""
    staged = stage_visits(load(spark, data_dir, "user_connections"))
    return staged.select("connection_id", "visit_time", "visit_hour")


def inbox_insert_times(
    spark: SparkSession, data_dir: str, now: datetime | None = INSERT_TIME
) -> DataFrame:
    """Return the timestamp each pending action would be logged with; `now=None` uses the current time."""
    stored_at = F.coalesce("logged_at", time_or_now(now)).alias("stored_at")
    return load(spark, data_dir, "activity_inbox").select(
        "inbox_seq", "logged_at", stored_at
    )


def recording_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's recording delay in days and the extraction time for its sale date."""
    return load(spark, data_dir, "course_orders").select(
        "order_id",
        F.datediff(day_of("created_at"), "sale_date").alias("delay_days"),
        shift_timestamp("sale_date", days=1, hours=NIGHTLY_RUN_HOUR).alias(
            "extracted_at"
        ),
    )
