"""Tests for CSV deliveries, using synthetic lines, some of them deliberately malformed."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from coursetally.schemas import VISITS_SCHEMA
from coursetally.sources.csv_files import (
    MalformedInputError,
    read_delivery,
    read_mart_csv,
    write_mart_csv,
)
from tests.support import assert_rows

HEADER = ",".join(VISITS_SCHEMA.names)
LINE = "C1,NA,2026-03-08 02:30:00, MOBILE,"
ROW = ("C1", "NA", datetime(2026, 3, 8, 2, 30), " MOBILE", None)


def deliver(spark, folder, **files):
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines))
    return read_delivery(spark, str(folder), VISITS_SCHEMA)


def test_every_data_line_is_parsed_or_rejected(spark, tmp_path):
    malformed_lines = {
        "C2,U1": "incomplete",
        'C3,U1,,MOBILE,"/open': "incomplete",
        "   ": "incomplete",
        "C4,U1,2026-03-08,MOBILE,/": "bad_visit_time",
        HEADER: "repeated_header",
    }
    delivery = deliver(
        spark, tmp_path, good=[HEADER, LINE, "", LINE], bad=[HEADER, *malformed_lines]
    )
    assert_rows(delivery.rows, [ROW, ROW])
    rejects = [(Path(file).name, *rest) for file, *rest in delivery.rejects.collect()]
    assert_rows(rejects, [("bad.csv", *reject) for reject in malformed_lines.items()])
    with pytest.raises(MalformedInputError, match="bad.csv"):
        delivery.require_well_formed()


def test_resolves_columns_by_name(spark, tmp_path):
    header = 'viewed_page,extra,"device",visit_time,user_id,connection_id'
    lines = [header, ",x, MOBILE,2026-03-08 02:30:00,NA,C1"]
    assert_rows(deliver(spark, tmp_path, shuffled=lines).rows, [ROW])


def test_splits_large_file_without_dropping_or_duplicating_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    delivery = deliver(
        spark, tmp_path, large=[HEADER, *[LINE] * 500], small=[HEADER, LINE]
    )
    assert_rows(delivery.rows, [ROW] * 501)
    delivery.require_well_formed()


def test_reads_gzip_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress(f"﻿{HEADER}\r\n{LINE}\r\n".encode())
    )
    assert_rows(deliver(spark, tmp_path).rows, [ROW])


def test_rejects_missing_column_or_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, str(tmp_path / "absent"), VISITS_SCHEMA)
    with pytest.raises(MalformedInputError, match="viewed_page"):
        deliver(spark, tmp_path, short=["connection_id,user_id,visit_time,device"])


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    swapped_header = "user_id,connection_id,visit_time,device,viewed_page"
    with pytest.raises(PySparkException, match="lacks the header"):
        deliver(
            spark, tmp_path, one=[HEADER, LINE], two=[swapped_header, LINE]
        ).rejects.collect()


def test_mart_csv_round_trip_preserves_arbitrary_strings(spark, space):
    quoted = ['a, "b"', 'end\\",', "two\nlines", "cr\rlf\r\n"]
    values = [None, "", " padded ", "back\\slash", "NA", "#", "서예", *quoted]
    mart = spark.createDataFrame(
        [(value, n) for n, value in enumerate(values)], "course_id string, n int"
    )
    write_mart_csv(mart.coalesce(2), space.path("mart"))
    assert_rows(read_mart_csv(spark, space.path("mart"), mart.schema), mart)
    assert_rows(read_mart_csv(spark, space.path("mart")), mart)


def test_rows_and_rejects_come_from_single_scan(spark, tmp_path):
    delivery = deliver(spark, tmp_path, only=[HEADER, LINE, "C2,U1", HEADER])
    (tmp_path / "only.csv").write_text("")
    assert (delivery.rows.count(), delivery.rejects.count()) == (1, 2)
