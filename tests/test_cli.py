from datetime import date

import pytest

from coursetally.cli import build_parser, main
from coursetally.jobs.marts import read_mart
from coursetally.jobs.sql import STORED_MART
from coursetally.plans.sales.sql import POPULARITY_RANK
from coursetally.session import build_session
from tests.support import assert_matches_sql, get_data_folder


def test_job_parameters_become_typed_options():
    command = "daily-refresh --source s --landing l --mart m --popularity p"
    assert build_parser().parse_args(command.split()).run_date is None
    assert build_parser().parse_args(
        f"{command} --run-date 2026-06-09".split()
    ).run_date == date(2026, 6, 9)


@pytest.mark.parametrize(
    "line",
    [
        "",
        "report",
        "build-mart --source s",
        "store-orders --source s --table t --grain week",
    ],
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())


def test_report_is_printed_or_saved(spark, tmp_path, capsys):
    argv = [
        "report",
        "top-bottom-courses",
        "--data-dir",
        get_data_folder("sf0.001"),
        "--k",
        "2",
    ]
    main(argv)
    assert capsys.readouterr().out.count("|bottom") == 2
    main([*argv, "--save", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == 4


def test_batch_and_streaming_pipelines_build_same_mart(spark, space):
    data_dir = get_data_folder("sf0.001")
    db = space.database
    root = space.root
    spark.read.parquet(f"{data_dir}/course_orders.parquet").write.parquet(
        f"{root}/orders"
    )
    for command in [
        f"register --path {root}/orders --table {db}.orders",
        f"build-mart --source {db}.orders --mart {db}.mart",
        f"daily-refresh --source {db}.orders --landing {root}/landing --mart {db}.mart --popularity {db}.top",
        f"publish-sales --source {db}.orders --topic {root}/topic --checkpoint {root}/publisher",
        f"stream-mart --topic {root}/topic --mart {db}.live --quarantine {db}.bad --checkpoint {root}/reader"
        " --batch-size 1",
        f"compact --table {db}.live --dated-by sale_date --grain month",
    ]:
        main(command.split())
    assert_matches_sql(read_mart(spark, f"{db}.mart"), STORED_MART, data_dir)
    assert_matches_sql(read_mart(spark, f"{db}.live"), STORED_MART, data_dir)
    assert_matches_sql(spark.table(f"{db}.top"), POPULARITY_RANK, data_dir)


def test_build_session_preserves_existing_config(spark, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        build_session().conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
