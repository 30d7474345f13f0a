"""Staging queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.plans.staging import changes, events, sales, visits
from coursetally.sources.datasets import load

# Maps the TPC-H style `orders` table to the payment schema.
TPCH_ORDERS = sales.ExternalOrderMapping(
    order_id="o_orderkey",
    user_id="o_custkey",
    course_id="o_orderpriority",
    price="o_totalprice",
    payment_status="o_orderstatus",
    sale_date="o_orderdate",
    statuses={"F": "COMPLETED", "P": "CANCELLED"},
)


def stage_foreign_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map external orders to the staging schema."""
    return sales.stage_external_orders(load(spark, data_dir, "orders"), TPCH_ORDERS)


def completed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments, which count as sales."""
    return sales.filter_completed(load(spark, data_dir, "course_orders"))


def first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits by connection ID, keeping the earliest received row."""
    return visits.deduplicate_by_connection(load(spark, data_dir, "user_connections"))


def encode_sale_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each payment to a JSON sale event string."""
    payloads = events.encode_events(load(spark, data_dir, "course_orders"))
    return payloads.select(F.col("payload").cast("string").alias("message"))


def decode_sale_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived messages into typed columns, with a rejection reason for invalid ones."""
    return events.decode_events(load(spark, data_dir, "sale_messages")).drop(
        "received_at", "payload"
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment status history with validity intervals."""
    return changes.build_status_history(load(spark, data_dir, "order_changes"))
