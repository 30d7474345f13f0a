from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursetally.jobs import loads
from coursetally.sources.datasets import load
from coursetally.sources.warehouse import (
    CatalogTarget,
    JdbcTarget,
    read_table,
    replace_table,
)
from tests.examples import clean_orders, few_visits
from tests.support import assert_rows


def test_load_marts_infers_schema_and_skips_missing_files(spark, space, tmp_path):
    (tmp_path / "daily.csv").write_text(
        "day,course,sales,revenue\n2026-01-02,A,3,10.25\n"
    )
    daily_table = space.table("daily")
    skipped_table = space.table("kept")
    for table in (daily_table, skipped_table):
        replace_table(spark.range(2), table)
    statuses = loads.load_marts(
        spark,
        {f"{tmp_path}/absent.csv": skipped_table, f"{tmp_path}/daily.csv": daily_table},
    )
    assert statuses == {skipped_table: "missing", daily_table: "loaded"}
    assert_rows(spark.table(daily_table), [(date(2026, 1, 2), "A", 3, 10.25)])
    assert spark.table(skipped_table).count() == 2


def test_load_marts_fails_on_malformed_file_and_preserves_table(spark, space, tmp_path):
    # The second record is intentionally malformed.
    (tmp_path / "daily.csv").write_text("course,sales\nA,1\nB,2,surplus\n")
    replace_table(spark.range(2), space.table("daily"))
    with pytest.raises(Exception, match="MALFORMED"):
        loads.load_marts(spark, {f"{tmp_path}/daily.csv": space.table("daily")})
    assert read_table(spark, space.table("daily")).count() == 2


def test_load_dense_sales_preserves_decimal_scale_over_jdbc(spark, space):
    target = JdbcTarget(
        f"jdbc:derby:memory:{space.database};create=true", "dashboard_sales"
    )
    orders = clean_orders(spark).replace("D", "D" * 51, "course_id")
    catalog = spark.createDataFrame([("listed",), ("L" * 51,)], ["course_id"])
    for end_date in (date(2026, 1, 31), date(2026, 1, 10)):
        loads.load_dense_sales(
            orders,
            catalog,
            target,
            space.table("rejects"),
            date(2025, 12, 31),
            end_date,
        )
    totals = (
        target.read(spark)
        .groupBy("course_id")
        .agg(F.count("*"), F.max("cumulative_revenue"))
    )
    assert_rows(totals, [("A", 11, Decimal("350.5")), ("listed", 11, Decimal(0))])
    rejects = spark.table(space.table("rejects")).select(
        "course_id", "daily_sales_count", "reason"
    )
    assert_rows(rejects, [("D" * 51, 1, "too_long"), ("L" * 51, None, "too_long")])


def test_load_visits_records_rejection_reasons(spark, space):
    visits = few_visits(spark).replace("/c", "/" * 101, "viewed_page")
    visits = visits.withColumn("received_at", F.col("visit_time"))
    target = CatalogTarget(space.table("visits"))
    loads.load_visits(visits, target, space.table("rejects"))
    loaded = target.read(spark).select("connection_id", "connection_hour")
    assert_rows(loaded, [("C1", 8), ("C2", 8), ("C3", 8), ("C5", 19)])
    rejects = spark.table(space.table("rejects")).select(
        "connection_id", "user_id", "reason"
    )
    assert_rows(
        rejects,
        [
            (None, "U3", "null_key"),
            ("C4", "U2", "too_long"),
            ("C1", "U4", "repeated_key"),
        ],
    )


def test_load_visits_row_counts_reconcile_with_source(spark, space, awkward_folder):
    visits = load(spark, awkward_folder, "user_connections")
    target = CatalogTarget(space.table("visits"))
    loads.load_visits(visits, target, space.table("rejects"))
    rejected_count = spark.table(space.table("rejects")).distinct().count()
    assert target.read(spark).count() + rejected_count == visits.distinct().count()


def test_append_activity_continues_id_sequence_and_preserves_existing_files(
    spark, space
):
    event_time = datetime(2026, 1, 1, 12)
    load_time = datetime(2026, 1, 2, 3)
    inbox = spark.createDataFrame(
        [
            (9, None, None, None),
            (2, "u", "login", event_time),
            (5, "u" * 51, "login", None),
        ],
        "inbox_seq bigint, user_id string, event_type string, logged_at timestamp_ntz",
    )
    log_table = space.table("log")
    rejects_table = space.table("rejects")
    loads.append_activity(inbox, log_table, rejects_table, load_time)
    assert_rows(
        spark.table(log_table),
        [(1, "u", "login", event_time), (2, None, None, load_time)],
    )
    existing_files = set(spark.table(log_table).inputFiles())

    loads.append_activity(inbox, log_table, rejects_table)
    assert existing_files < set(spark.table(log_table).inputFiles())
    is_recent = (
        "logged_at BETWEEN localtimestamp() - INTERVAL 2 HOURS AND localtimestamp()"
    )
    recent_events = spark.table(log_table).filter(is_recent)
    assert [row.log_id for row in recent_events.collect()] == [4]
    assert_rows(
        spark.table(rejects_table).select("inbox_seq", "reason"), [(5, "too_long")] * 2
    )


def test_load_visits_scans_full_rows_once(spark, space, spread_out):
    rows_read = spark.sparkContext.accumulator(0)
    tracked_page = F.udf(lambda page: rows_read.add(1) or page)("viewed_page")
    visits = few_visits(spark).withColumns(
        {"received_at": F.col("visit_time"), "viewed_page": tracked_page}
    )
    loads.load_visits(
        visits, CatalogTarget(space.table("visits")), space.table("rejects")
    )
    assert rows_read.value == few_visits(spark).count()
