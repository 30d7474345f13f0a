"""Schemas and monetary decimal types shared by the batch and streaming jobs."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(18, 2)
AMOUNT_TYPE = DecimalType(38, 2)

ORDERS_SCHEMA = (
    StructType()
    .add("order_id", StringType())
    .add("user_id", StringType())
    .add("course_id", StringType())
    .add("price", PRICE_TYPE)
    .add("payment_status", StringType())
    .add("sale_date", DateType())
    .add("created_at", TimestampNTZType())
)

VISITS_SCHEMA = (
    StructType()
    .add("connection_id", StringType())
    .add("user_id", StringType())
    .add("visit_time", TimestampNTZType())
    .add("device", StringType())
    .add("viewed_page", StringType())
)

MESSAGES_SCHEMA = (
    StructType()
    .add("msg_offset", LongType())
    .add("received_at", TimestampNTZType())
    .add("payload", BinaryType())
)

ACTIVITY_LOG_SCHEMA = (
    StructType()
    .add("log_id", LongType())
    .add("user_id", StringType())
    .add("event_type", StringType())
    .add("logged_at", TimestampNTZType())
)

SALES_MART_SCHEMA = (
    StructType()
    .add("sale_date", DateType())
    .add("sale_year", IntegerType())
    .add("sale_month", IntegerType())
    .add("course_id", StringType())
    .add("daily_sales_count", LongType())
    .add("daily_revenue", AMOUNT_TYPE)
    .add("mtd_cumulative_revenue", AMOUNT_TYPE)
    .add("mtd_cumulative_sales_count", LongType())
)

POPULARITY_MART_SCHEMA = (
    StructType()
    .add("course_id", StringType())
    .add("total_revenue", AMOUNT_TYPE)
    .add("total_sales_count", LongType())
    .add("avg_daily_revenue", DoubleType())
    .add("position", LongType())
)

TRAFFIC_MART_SCHEMA = (
    StructType().add("visit_hour", IntegerType()).add("total_visits", LongType())
)

DEVICE_HOURS_SCHEMA = (
    StructType()
    .add("hour_start", TimestampNTZType())
    .add("device", StringType())
    .add("total_visits", LongType())
)

DEVICE_HOUR_AUDIENCE_SCHEMA = (
    StructType([*DEVICE_HOURS_SCHEMA])
    .add("total_views", LongType())
    .add("unique_users", LongType())
)

# Payment statuses used in business logic; comparisons require an exact match.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
REFUNDED = "REFUNDED"

# The fields that every payment is expected to have.
REQUIRED_SALE_FIELDS = ["order_id", "course_id", "price"]

# Maximum string lengths, in code points, for the dashboard tables and the activity log.
COURSE_TEXT_LIMITS = {"course_id": 50}
VISIT_TEXT_LIMITS = {
    "connection_id": 50,
    "user_id": 50,
    "device": 20,
    "viewed_page": 100,
}
ACTIVITY_TEXT_LIMITS = {"user_id": 50, "event_type": 50}
