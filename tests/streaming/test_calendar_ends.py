"""Placeholder and mistyped dates must not fail a streaming query. All test rows are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from coursetally.sources.datasets import follow
from coursetally.streaming import queries, sql, traffic
from coursetally.streaming.runner import StreamRun
from tests.awkward import write_tables
from tests.support import assert_matches_sql, assert_rows, parametrize_sql_cases

BOUNDARY_TIMESTAMPS = [
    datetime.min,
    datetime(226, 6, 8, 12),
    datetime(1582, 10, 10),
    datetime(9999, 12, 31, 23, 59, 59),
]
RECEIVED_AT = datetime(2026, 6, 8)


def message(offset, event_time):
    payload = f'{{"order_id": "O{offset}", "payment_status": "COMPLETED", "sale_date": "{event_time.date()}"}}'
    return offset, RECEIVED_AT, payload.encode()


@pytest.fixture(scope="module")
def far_folder(tmp_path_factory):
    sales = [
        (f"O{ts.year}", "U", "A", Decimal(1), "COMPLETED", ts.date(), ts)
        for ts in BOUNDARY_TIMESTAMPS
    ]
    tables = {
        "course_orders": sales,
        "order_changes": [(seq, "INSERT", *sale) for seq, sale in enumerate(sales)],
        "user_connections": [
            ("C", "U", ts, "MOBILE", "/a", RECEIVED_AT) for ts in BOUNDARY_TIMESTAMPS
        ],
        "sale_messages": [
            message(offset, ts) for offset, ts in enumerate(BOUNDARY_TIMESTAMPS)
        ],
        "course_catalog": [("A", "/a", None)],
    }
    return write_tables(tmp_path_factory.mktemp("far"), tables)


@parametrize_sql_cases(
    (queries.stream_mtd_mart, sql.EVENT_MART),
    (queries.stream_order_state, sql.ORDER_STATE),
    (queries.stream_hourly_traffic, sql.LIVE_HOURLY_TRAFFIC),
    (queries.stream_closed_hour_traffic, sql.CLOSED_HOUR_TRAFFIC),
    (queries.stream_visit_sessions, sql.LIVE_SESSIONS),
    (queries.stream_view_to_purchase, sql.PROMPT_PURCHASES),
)
def test_includes_rows_with_boundary_timestamps(spark, far_folder, query, statement):
    assert_matches_sql(query(spark, far_folder), statement, far_folder)


def test_reports_visit_with_windows_starting_before_year_1(spark, space, far_folder):
    visits_df = follow(spark, far_folder, "user_connections")
    table = space.table("trending")
    traffic.maintain_trending_pages(
        visits_df, table, StreamRun(space.path("progress"))
    ).awaitTermination()
    window_counts_df = spark.sql(
        f"SELECT year(period_start), count(*) FROM {table} GROUP BY 1"
    )
    assert_rows(window_counts_df, [(1, 1), (226, 4), (1582, 4), (9999, 4)])
    reported_df = spark.table(f"{table}_cut_short").select("visit_time", "reason")
    assert_rows(reported_df, [(datetime.min, "period_before_year_1")])
