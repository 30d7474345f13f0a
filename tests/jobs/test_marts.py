from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from coursetally.jobs import extracts, marts, models, orders
from coursetally.plans.sales.mart import aggregate_daily_sales, build_sales_mart
from coursetally.plans.sales.popularity import build_popularity_mart
from coursetally.schemas import ORDERS_SCHEMA, SALES_MART_SCHEMA
from coursetally.sources.periods import read_period_table
from coursetally.sources.warehouse import (
    CatalogTarget,
    JdbcTarget,
    read_table,
    replace_table,
)
from tests.examples import clean_orders, dirty_orders
from tests.support import (
    assert_rows,
    list_partition_files,
    make_df_from_csv,
    get_rewritten_partitions,
    run_with_injected_failures,
)


@pytest.fixture
def shop(spark, space):
    """Create a source table of clean orders, build its mart, and return both table names."""
    table_names = SimpleNamespace(
        source=space.table("source"), mart=space.table("mart")
    )
    replace_table(clean_orders(spark), table_names.source)
    marts.build_mart(spark, table_names.source, table_names.mart)
    return table_names


@pytest.fixture
def feed(spark):
    """Return a CDC feed (move O01 to March, delete O06, insert O12) and the orders expected after applying it."""
    upserted_orders = make_df_from_csv(
        spark,
        ORDERS_SCHEMA,
        """
        O01,U1,B,100,COMPLETED,2026-03-05,2026-03-06 00:00:00
        O12,U7,A,5,COMPLETED,,2026-03-06 00:00:00
        """,
    )
    upserts = upserted_orders.withColumnRenamed("created_at", "changed_at").withColumn(
        "change_kind", F.lit("UPDATE")
    )
    stale_changes = upserts.withColumns({"change_id": F.lit(1), "price": F.lit(7)})
    deletes = spark.createDataFrame(
        [("O06", "DELETE", 3)] * 2, ["order_id", "change_kind", "change_id"]
    )
    changes = (
        upserts.withColumn("change_id", F.lit(2))
        .unionByName(stale_changes)
        .unionByName(deletes, True)
    )
    return changes, clean_orders(spark).filter(
        ~F.col("order_id").isin("O01", "O06")
    ).union(upserted_orders)


def test_rebuild_overwrites_entire_mart(spark, shop):
    replace_table(dirty_orders(spark), shop.source)
    marts.build_mart(spark, shop.source, shop.mart)
    assert_rows(
        marts.read_mart(spark, shop.mart), build_sales_mart(dirty_orders(spark))
    )


def test_daily_refresh_recovers_from_failures_and_rewrites_one_month(
    spark, space, shop
):
    yesterday_orders = make_df_from_csv(
        spark, ORDERS_SCHEMA, "O12,U7,A,5,COMPLETED,2026-01-15"
    )
    out_of_window_orders = make_df_from_csv(
        spark, ORDERS_SCHEMA, "O13,U7,A,5,COMPLETED,2026-01-16 \n O14,U7,A,5,COMPLETED"
    )
    expected_orders = (
        clean_orders(spark).filter("order_id <> 'O07'").union(yesterday_orders)
    )
    replace_table(expected_orders.union(out_of_window_orders), shop.source)
    files_before = list_partition_files(spark, shop.mart)
    ranking_table = space.table("ranking")

    run_with_injected_failures(
        lambda: marts.daily_refresh(
            spark,
            shop.source,
            space.path("landing"),
            shop.mart,
            ranking_table,
            date(2026, 1, 16),
        )
    )
    assert_rows(marts.read_mart(spark, shop.mart), build_sales_mart(expected_orders))
    assert_rows(
        read_table(spark, ranking_table),
        build_popularity_mart(aggregate_daily_sales(expected_orders)),
    )
    assert get_rewritten_partitions(
        files_before, list_partition_files(spark, shop.mart)
    ) == {"2026-01-01"}


def test_ranking_refresh_reaggregates_only_months_changed_by_any_job(
    spark, space, shop
):
    ranking_table = space.table("ranking")
    monthly_table = space.table("ranking_months")

    def refresh_and_check_ranking():
        marts.daily_refresh(
            spark,
            shop.source,
            space.path("landing"),
            shop.mart,
            ranking_table,
            date(2026, 1, 16),
        )
        assert_rows(
            read_table(spark, ranking_table),
            build_popularity_mart(
                aggregate_daily_sales(read_table(spark, shop.source))
            ),
        )

    refresh_and_check_ranking()
    files_before = list_partition_files(spark, monthly_table)
    refresh_and_check_ranking()
    assert (
        get_rewritten_partitions(
            files_before, list_partition_files(spark, monthly_table)
        )
        == {"2026-01-01"}
        != set(files_before)
    )

    # This rebuild empties every existing month and adds a new month plus sales with a null date.
    replacement_orders = make_df_from_csv(
        spark, ORDERS_SCHEMA, "O12,U7,A,5,COMPLETED,2027-07-01 \n O13,U7,B,,COMPLETED"
    )
    replace_table(replacement_orders, shop.source)
    marts.build_mart(spark, shop.source, shop.mart)
    refresh_and_check_ranking()


def test_daily_refresh_aborts_when_extract_fails(spark, space, shop):
    files_before = list_partition_files(spark, shop.mart)
    with pytest.raises(AnalysisException):
        marts.daily_refresh(
            spark,
            space.table("absent"),
            space.path("landing"),
            shop.mart,
            space.table("ranking"),
        )
    assert list_partition_files(spark, shop.mart) == files_before
    assert not spark.catalog.tableExists(space.table("ranking"))


def test_backfill_preserves_row_state_on_retry(spark, space, shop):
    late_orders_csv = "O12,U7,A,5,COMPLETED,2026-01-20,2026-03-01 00:00:00 \n O13,U7,A,5,COMPLETED,,2026-03-02 00:00:00"
    all_orders = clean_orders(spark).union(
        make_df_from_csv(spark, ORDERS_SCHEMA, late_orders_csv)
    )
    replace_table(all_orders, shop.source)
    files_before = list_partition_files(spark, shop.mart)
    log_table = space.table("restatements")
    since = datetime(2026, 3, 1)

    run_with_injected_failures(
        lambda: marts.backfill_late_sales(
            spark, shop.source, shop.mart, log_table, since
        )
    )
    backfilled_df = marts.read_backfilled_mart(spark, shop.mart, log_table, since)
    assert_rows(backfilled_df.drop("row_state"), build_sales_mart(all_orders))
    assert_rows(
        backfilled_df.filter("row_state <> 'same'").select(
            "sale_date", "course_id", "row_state"
        ),
        [
            (date(2026, 1, 20), "A", "new"),
            (date(2026, 1, 31), "A", "restated"),
            (None, "A", "new"),
        ],
    )
    assert get_rewritten_partitions(
        files_before, list_partition_files(spark, shop.mart)
    ) == {"2026-01-01", "__HIVE_DEFAULT_PARTITION__"}


def test_backfill_handles_sentinel_dates(spark, space, shop):
    min_date_row = "O12,U7,A,5,COMPLETED,0001-01-01,2026-03-01"
    max_date_row = "O13,U7,A,5,COMPLETED,9999-12-31,2026-03-01"
    all_orders = clean_orders(spark).union(
        make_df_from_csv(spark, ORDERS_SCHEMA, f"{min_date_row}\n{max_date_row}")
    )
    replace_table(all_orders, shop.source)
    marts.backfill_late_sales(
        spark, shop.source, shop.mart, space.table("log"), datetime(2026, 3, 1)
    )
    assert_rows(marts.read_mart(spark, shop.mart), build_sales_mart(all_orders))


def test_audit_reports_each_discrepancy_type(spark, shop):
    assert marts.audit_mart(spark, shop.source, shop.mart).isEmpty()
    late_orders = make_df_from_csv(
        spark, ORDERS_SCHEMA, "O12,U7,A,5,COMPLETED,2026-01-01 \n O13,U7,,,COMPLETED"
    )
    replace_table(
        clean_orders(spark).filter("course_id <> 'B'").union(late_orders), shop.source
    )
    expected = [
        (date(2026, 1, 1), "A", "wrong_day"),
        (date(2026, 1, 31), "A", "wrong_total"),
        (date(2026, 1, 15), "B", "surplus"),
        (None, None, "missing"),
    ]
    findings = marts.audit_mart(spark, shop.source, shop.mart)
    assert_rows(findings.select("sale_date", "course_id", "finding"), expected)


def test_correct_mart_updates_old_and_new_months_of_changed_orders(
    spark, space, shop, feed
):
    changes, expected_orders = feed
    replace_table(changes, space.table("changes"))
    files_before = list_partition_files(spark, shop.mart)
    run_with_injected_failures(
        lambda: marts.correct_mart(
            spark, shop.source, space.table("changes"), shop.mart
        )
    )
    assert_rows(marts.read_mart(spark, shop.mart), build_sales_mart(expected_orders))
    assert get_rewritten_partitions(
        files_before, list_partition_files(spark, shop.mart)
    ).isdisjoint({"2025-01-01", "2026-01-01"})


@pytest.mark.parametrize("grain", ["day", "month"])
def test_merge_recovers_from_failures(spark, space, feed, grain):
    (changes, expected_orders), table = feed, space.table("payments")
    orders.store_orders(clean_orders(spark).union(dirty_orders(spark)), table, grain)
    files_before = list_partition_files(spark, table)
    run_with_injected_failures(
        lambda: orders.merge_order_changes(changes, table, grain)
    )
    assert_rows(
        read_period_table(spark, table), expected_orders.union(dirty_orders(spark))
    )
    assert "2026-01-01" not in get_rewritten_partitions(
        files_before, list_partition_files(spark, table)
    )


def test_read_date_range_prunes_partitions(spark, tmp_path):
    marts.export_by_date(build_sales_mart(clean_orders(spark)), str(tmp_path))
    for file in tmp_path.glob("sale_date=2025*/*.parquet"):
        file.write_bytes(b"corrupted on purpose")
    january_df = marts.read_date_range(
        spark, str(tmp_path), date(2026, 1, 2), date(2026, 1, 31)
    )
    assert sorted(row.mtd_cumulative_revenue for row in january_df.collect()) == [
        20,
        450,
        600,
    ]


def test_export_removes_stale_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    marts.export_by_date(build_sales_mart(clean_orders(spark)), str(tmp_path))
    marts.export_by_date(build_sales_mart(dirty_orders(spark)), str(tmp_path))
    partition_dirs = {path.name for path in tmp_path.glob("sale_date=*")}
    assert partition_dirs == {"sale_date=2026-03-01", "sale_date=2026-03-02"}


def test_extract_overwrites_only_its_run_date_partition(spark, shop, tmp_path):
    def extract_and_count(run_date):
        return extracts.extract_recorded_yesterday(
            spark, shop.source, str(tmp_path), run_date
        ).count()

    assert (
        extract_and_count(date(2026, 1, 1)),
        extract_and_count(date(2026, 1, 2)),
    ) == (1, 2)
    yesterday = date.today() - timedelta(days=1)
    replace_table(
        make_df_from_csv(
            spark, ORDERS_SCHEMA, f"O1,U1,A,1,FAILED,2026-01-01,{yesterday} 23:59:59"
        ),
        shop.source,
    )
    assert (extract_and_count(date(2026, 1, 2)), extract_and_count(None)) == (0, 1)
    assert Path(tmp_path, "run_date=2026-01-02").is_dir()
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("order_id"), [("O01",), ("O1",)]
    )


def test_model_build_stores_violations_and_overwrites_previous_results(
    spark, space, shop
):
    replace_table(dirty_orders(spark), space.table("dirty"))
    report = models.build_sales_models(spark, space.table("dirty"), space.database)
    assert_rows(report.groupBy("status").count(), [("built", 2), ("fail", 4)])
    assert_rows(
        spark.table(space.table(models.VIOLATIONS_TABLE)).select("test", "order_id"),
        [
            ("unique_order_id", "O20"),
            ("not_null_order_id", None),
            ("not_null_course_id", "O21"),
            ("not_null_price", "O22"),
        ],
    )
    report = models.build_sales_models(spark, shop.source, space.database)
    assert_rows(
        report.select("status", "n_rows"),
        [("built", 11), ("built", 7), *[("pass", 0)] * 4],
    )


def test_require_types_rejects_schema_mismatch(spark):
    invalid_df = (
        build_sales_mart(clean_orders(spark))
        .drop("course_id")
        .withColumn("daily_revenue", F.lit(1.0))
    )
    with pytest.raises(
        TypeError, match="course_id is missing.*daily_revenue is double"
    ):
        marts.require_types(invalid_df, SALES_MART_SCHEMA)


def test_audit_reports_duplicate_row_as_surplus(spark, shop):
    spark.table(shop.mart).filter("course_id = 'B'").write.insertInto(shop.mart)
    findings = marts.audit_mart(spark, shop.source, shop.mart)
    assert_rows(
        findings.select("sale_date", "course_id", "finding"),
        [(date(2026, 1, 15), "B", "surplus")],
    )


@pytest.mark.parametrize("grain", ["day", "month"])
def test_change_feed_handles_out_of_order_and_replayed_batches(
    spark, space, shop, feed, grain
):
    (changes, expected_orders), table = feed, space.table("payments")
    orders.store_orders(clean_orders(spark), table, grain)
    files_before = list_partition_files(spark, shop.mart)
    orders.apply_change_feed(changes.filter("change_id = 3"), table, shop.mart, grain)
    second_batch = changes.filter("change_id = 2")
    run_with_injected_failures(
        lambda: orders.apply_change_feed(second_batch, table, shop.mart, grain)
    )
    files_after = list_partition_files(spark, shop.mart)
    assert get_rewritten_partitions(files_before, files_after).isdisjoint(
        {"2025-01-01", "2026-01-01"}
    )

    stale_changes = changes.filter("change_id = 1").replace("O12", "O06", "order_id")
    for batch in (stale_changes, changes):
        orders.apply_change_feed(batch, table, shop.mart, grain)
    assert list_partition_files(spark, shop.mart) == files_after
    assert_rows(read_period_table(spark, table), expected_orders)
    assert_rows(marts.read_mart(spark, shop.mart), build_sales_mart(expected_orders))


@pytest.mark.parametrize("in_database", [False, True])
def test_refresh_and_serve_publishes_both_marts(spark, space, shop, in_database):
    def make_target(name):
        if in_database:
            return JdbcTarget(f"jdbc:derby:memory:{space.database};create=true", name)
        return CatalogTarget(space.table(name))

    all_orders = clean_orders(spark).union(
        make_df_from_csv(spark, ORDERS_SCHEMA, "O12,U7,A,0.05,COMPLETED,2026-01-15")
    )
    replace_table(all_orders, shop.source)
    job_args = shop.source, space.path("landing"), shop.mart, space.table("ranking")
    run_with_injected_failures(
        lambda: marts.refresh_and_serve(
            spark, *job_args, make_target, date(2026, 1, 16)
        )
    )
    daily_df, ranking_df = (
        make_target(name).read(spark)
        for name in (marts.SERVED_MART, marts.SERVED_POPULARITY)
    )
    assert_rows(
        daily_df, build_sales_mart(all_orders).drop("mtd_cumulative_sales_count")
    )
    assert_rows(
        ranking_df,
        build_popularity_mart(aggregate_daily_sales(all_orders)).drop("position"),
    )
