import json
from decimal import Decimal

from pyspark.sql import functions as F

from coursetally.plans.staging import events, field_queries, queries, sql
from coursetally.plans.staging.sales import (
    ExternalOrderMapping,
    stage_external_orders,
    stage_sales,
)
from coursetally.sources.datasets import load
from tests.examples import clean_orders
from tests.support import assert_matches_sql, assert_rows, parametrize_sql_cases


@parametrize_sql_cases(
    (queries.stage_foreign_orders, sql.STAGED_FOREIGN_ORDERS),
    (queries.completed_payments, sql.COMPLETED_PAYMENTS),
    (queries.first_visits, sql.FIRST_VISITS),
    (queries.decode_sale_events, sql.DECODED_EVENTS),
    (queries.order_status_history, sql.ORDER_STATUS_HISTORY),
    (field_queries.delivered_visit_times, sql.DELIVERED_VISIT_TIMES),
    (field_queries.delivered_sale_dates, sql.DELIVERED_SALE_DATES),
    (field_queries.delivered_prices, sql.DELIVERED_PRICES),
    (field_queries.foreign_keys_as_text, sql.FOREIGN_KEYS_AS_TEXT),
    (field_queries.foreign_order_labels, sql.FOREIGN_ORDER_LABELS),
    (field_queries.sale_months, sql.SALE_MONTHS),
    (field_queries.visit_hours, sql.VISIT_HOURS),
    (field_queries.inbox_insert_times, sql.INBOX_INSERT_TIMES),
    (field_queries.recording_delays, sql.RECORDING_DELAYS),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_encoded_events_are_valid_json_with_all_fields(spark, folder):
    messages = queries.encode_sale_events(spark, folder).collect()
    payloads = [json.loads(row.message, parse_float=Decimal) for row in messages]
    assert all(list(payload) == events.PUBLISHED_FIELDS for payload in payloads)
    source = load(spark, folder, "course_orders").withColumn(
        "sale_date", F.col("sale_date").cast("string")
    )
    assert_rows(
        [payload.values() for payload in payloads],
        source.select(events.PUBLISHED_FIELDS),
    )


def test_encoding_round_trip_preserves_max_precision_price(spark):
    orders = clean_orders(spark).withColumn(
        "price", F.lit(Decimal("-9999999999999999.99"))
    )
    decoded = events.decode_events(events.encode_events(orders))
    assert_rows(
        decoded.select(events.PUBLISHED_FIELDS), orders.select(events.PUBLISHED_FIELDS)
    )


def test_stage_sales_casts_string_columns(spark):
    orders = clean_orders(spark)
    string_orders = orders.select(
        *(F.col(name).cast("string") for name in orders.columns)
    )
    assert_rows(stage_sales(string_orders), stage_sales(orders))


def test_external_order_mapping_is_fully_configurable(spark):
    columns = ["number", "who", "item", "paid", "state", "day"]
    rows = [(1, 2, 3, 0.125, "ok", "2026-01-02"), (4, 5, 6, -2.675, "?", None)]
    external_orders = spark.createDataFrame(rows, columns)
    mapping = ExternalOrderMapping(
        *columns, {"ok": "COMPLETED"}, "FAILED", order_prefix="o-", user_prefix=""
    )
    staged = stage_external_orders(external_orders, mapping).drop(
        "sale_date", "sale_month"
    )
    expected = [
        ("o-1", "2", "3", Decimal("0.13"), "COMPLETED", 2026),
        ("o-4", "5", "6", Decimal("-2.68"), "FAILED", None),
    ]
    assert_rows(staged, expected)
