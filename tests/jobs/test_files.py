"""Tests for the file-based jobs. The input lines are synthetic, and two are intentionally malformed."""

from pathlib import Path

import pytest

from coursetally.jobs import files
from coursetally.sources.csv_files import MalformedInputError
from tests.support import assert_rows, run_with_injected_failures

ORDERS_CSV = """order_id,user_id,course_id,price,payment_status,sale_date,created_at
O1,U1,B,500,COMPLETED,2026-01-05,
O2,U1,A,20.5,COMPLETED,2026-01-09 10:00:00,2026-01-09 10:00:00
O3,U2,A,10,COMPLETED,2026-01-02,
O4,U2,"C, ""live""\",100,COMPLETED,2026-01-02,
O5,U2,A,99,CANCELLED,2026-01-03,
"""
VISITS_CSV = """connection_id,user_id,visit_time,device,viewed_page
C1,U1,2026-01-01 08:00:00,MOBILE,/
C2,U1,2026-01-01 19:00:00,MOBILE,/
,,2026-01-02 19:59:59,,
"""
BAD_ORDER = "O6,U3,A,free,COMPLETED,2026-01-04,"
BAD_VISIT = "C3,U1"


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "orders_csv").write_text(ORDERS_CSV + BAD_ORDER)
    (tmp_path / "visits_csv").write_text(VISITS_CSV + BAD_VISIT)
    return lambda *names: [str(tmp_path / name) for name in names]


def read_csv_output(folder):
    """Return the header, which all part files must share, followed by their records in file name order."""
    parts = [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("*.csv"))
    ]
    (header,) = {part[0] for part in parts}
    return [header, *(line for part in parts for line in part[1:])]


def test_traffic_and_sales_writes_sorted_output_and_overwrites_on_rerun(
    spark, paths, spread_out
):
    args = paths("visits_csv", "orders_csv", "traffic", "sales", "quarantine")
    files.traffic_and_sales(spark, *args)
    files.traffic_and_sales(spark, *args)
    assert read_csv_output(args[2]) == ["visit_hour,total_visits", "19,2", "8,1"]
    assert read_csv_output(args[3])[1:] == [
        "2026-01-02,2026,1,A,1,10.00,10.00,1",
        "2026-01-09,2026,1,A,1,20.50,30.50,2",
        "2026-01-05,2026,1,B,1,500.00,500.00,1",
        '2026-01-02,2026,1,"C, ""live""",1,100.00,100.00,1',
    ]
    rejects = spark.read.parquet(
        *paths("quarantine/orders", "quarantine/visits")
    ).collect()
    assert_rows(
        [(Path(file).name, line, reason) for file, line, reason in rejects],
        [
            ("orders_csv", BAD_ORDER, "bad_price"),
            ("visits_csv", BAD_VISIT, "incomplete"),
        ],
    )


def test_course_analytics_writes_seven_daily_columns_and_ranking(
    spark, paths, spread_out
):
    args = paths("orders_csv", "daily", "popularity", "quarantine")
    files.course_analytics(spark, *args)
    assert read_csv_output(args[1])[:3] == [
        "sale_date,sale_year,sale_month,course_id,daily_sales_count,daily_revenue,mtd_cumulative_revenue",
        "2026-01-02,2026,1,A,1,10.00,10.00",
        "2026-01-09,2026,1,A,1,20.50,30.50",
    ]
    expected_ranking = [
        "B,500.00,1,500.0,1",
        '"C, ""live""",100.00,1,100.0,2',
        "A,30.50,2,15.25,3",
    ]
    assert read_csv_output(args[2])[1:] == expected_ranking


@pytest.mark.parametrize(
    ("orders", "strict", "error"),
    [("absent", False, FileNotFoundError), ("orders_csv", True, MalformedInputError)],
)
def test_failed_input_validation_writes_no_output(
    spark, paths, tmp_path, orders, strict, error
):
    with pytest.raises(error):
        files.traffic_and_sales(
            spark,
            *paths("visits_csv", orders, "traffic", "sales", "quarantine"),
            strict,
        )
    assert {path.name for path in tmp_path.iterdir()} == {"orders_csv", "visits_csv"}


@pytest.mark.parametrize(
    ("stage", "name", "mended"),
    [
        (files.stage_sales_files, "orders_csv", ORDERS_CSV),
        (files.stage_visit_files, "visits_csv", VISITS_CSV),
    ],
    ids=["orders", "visits"],
)
def test_staging_corrected_file_overwrites_table_and_quarantine(
    spark, space, paths, stage, name, mended
):
    source_path, quarantine_path = paths(name, "quarantine")
    stage(spark, source_path, space.table("staged"), quarantine_path)
    assert spark.read.parquet(f"{quarantine_path}/*").count() == 1
    Path(source_path).write_text(mended)
    stage(spark, source_path, space.table("staged"), quarantine_path, strict=True)
    assert spark.read.parquet(f"{quarantine_path}/*").isEmpty()
    assert spark.table(space.table("staged")).count() == len(mended.splitlines()) - 1


@pytest.mark.parametrize("daily", ["", "orders_csv", "popularity", "quarantine/orders"])
def test_rejects_output_path_overlapping_input_or_other_output(
    spark, paths, tmp_path, daily
):
    with pytest.raises(ValueError, match="paths of their own"):
        files.course_analytics(
            spark, *paths("orders_csv", daily, "popularity", "quarantine")
        )
    assert {path.name for path in tmp_path.iterdir()} == {"orders_csv", "visits_csv"}


def test_incremental_load_ingests_new_files_exactly_once(spark, space, tmp_path):
    def run_load():
        return files.load_new_sales_files(spark, str(tmp_path), *tables)

    tables = [space.table(name) for name in ("staged", "quarantine", "ledger")]
    assert run_load() == 1
    (tmp_path / "m [1].csv").write_text(ORDERS_CSV + BAD_ORDER)
    assert run_load() == 2
    (tmp_path / "m [1].csv").write_text(
        "overwritten on purpose: a loaded file is not opened again"
    )
    (tmp_path / "a.csv").write_text(ORDERS_CSV)
    (tmp_path / "z.csv").write_text(ORDERS_CSV.splitlines()[0])
    run_with_injected_failures(run_load)
    report = sorted(files.report_loaded_files(spark, *tables).collect())
    assert [row[1:5] for row in report] == [
        (3, 5, 0, 729.5),
        (2, 5, 1, 729.5),
        (3, 0, 0, None),
    ]
