"""Encode and decode JSON sale and visit events. All functions support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.formats import parse_day, parse_precise_time, parse_price
from coursetally.functions.identifiers import order_label
from coursetally.functions.json_text import extract_text_fields, decode_utf8
from coursetally.operators.evaluation import with_columns_once
from coursetally.plans.staging.sales import SALE_FIELDS
from coursetally.schemas import VISITS_SCHEMA

PUBLISHED_FIELDS = ["order_id", "course_id", "price", "payment_status", "sale_date"]
OK = "ok"


def _encode_json_payload(df: DataFrame) -> DataFrame:
    json_text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.select(json_text.cast("binary").alias("payload"))


def encode_events(sales: DataFrame) -> DataFrame:
    """Serialize each payment to a flat UTF-8 JSON `payload`, including null fields."""
    return _encode_json_payload(sales.select(PUBLISHED_FIELDS))


def encode_visits(visits: DataFrame) -> DataFrame:
    """Serialize each visit to a flat UTF-8 JSON `payload`, keeping null fields and microsecond precision."""
    return _encode_json_payload(
        visits.select(VISITS_SCHEMA.names).withColumn(
            "visit_time", F.col("visit_time").cast("string")
        )
    )


def _with_text_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given top-level JSON fields as strings, plus `unreadable` (the parse error, or null)."""
    text, fields = F.col("_text"), F.col("_fields")
    parse_error = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(text.isNull(), "not_utf8")
        .when(fields.isNull(), "not_object")
    )
    decoded = messages.withColumn("_text", decode_utf8(F.col("payload")))
    parsed = with_columns_once(decoded, _fields=extract_text_fields(text, field_names))
    return parsed.select(
        *messages.columns, parse_error.alias("unreadable"), "_fields.*"
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse each message into typed payment fields and add its validation status as `verdict`.

    The status is the first match among `empty`, `not_utf8`, `not_object`, `bad_price`,
    `bad_date` and `ok`. Missing or malformed fields are null.
    """
    typed = with_columns_once(
        _with_text_fields(messages, SALE_FIELDS),
        _price=parse_price(F.col("price")),
        _day=parse_day(F.col("sale_date")),
    )
    validation_status = (
        F.when(F.col("price").isNotNull() & F.col("_price").isNull(), "bad_price")
        .when(F.col("sale_date").isNotNull() & F.col("_day").isNull(), "bad_date")
        .otherwise(OK)
    )
    validated = typed.withColumns(
        {
            "verdict": F.coalesce("unreadable", validation_status),
            "price": F.col("_price"),
            "sale_date": F.col("_day"),
        }
    )
    return validated.select(*messages.columns, "verdict", *SALE_FIELDS)


def decode_visits(messages: DataFrame) -> DataFrame:
    """Parse each message into typed visit fields and add a `verdict`: the parse error, `bad_time` or `ok`."""
    parsed = _with_text_fields(messages, VISITS_SCHEMA.names)
    visit_time = F.col("_time")
    typed = with_columns_once(parsed, _time=parse_precise_time(F.col("visit_time")))
    validation_status = F.when(
        F.col("visit_time").isNotNull() & visit_time.isNull(), "bad_time"
    ).otherwise(OK)
    validated = typed.withColumns(
        {
            "verdict": F.coalesce("unreadable", validation_status),
            "visit_time": visit_time,
        }
    )
    return validated.select(*messages.columns, "verdict", *VISITS_SCHEMA.names)


def clear_valid_payloads(events: DataFrame) -> DataFrame:
    """Set `payload` to null for valid events. Invalid events keep theirs for quarantine."""
    return events.withColumn(
        "payload", F.when(F.col("verdict") != OK, F.col("payload"))
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("verdict") == OK)


def set_aside(events: DataFrame) -> DataFrame:
    """Return invalid events for quarantine, with the raw payload and `verdict` renamed to `reason`."""
    return events.filter(F.col("verdict") != OK).select(
        "msg_offset", "received_at", "payload", F.col("verdict").alias("reason")
    )


def extract_order_feed(messages: DataFrame) -> DataFrame:
    """Extract the order and course from each parseable message, regardless of status, price or date."""
    label = order_label("order_id", "course_id").alias("label")
    return (
        _with_text_fields(messages, ["order_id", "course_id"])
        .filter(F.col("unreadable").isNull())
        .select("msg_offset", "order_id", "course_id", label)
    )
