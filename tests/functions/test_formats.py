from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from coursetally.functions.formats import parse_day, parse_price, parse_time


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_price_enforces_format_and_precision(spark):
    valid = ["0", "-0.5", "007.10", "9999999999999999.99"]
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "1,000",
        "١",
        "1" * 17,
        None,
    ]
    expected = {text: Decimal(text) for text in valid} | dict.fromkeys(invalid)
    assert parse_texts(spark, parse_price, expected) == expected


def test_parse_day_accepts_only_valid_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "2026-03-08 02:30:00": date(2026, 3, 8)}
    invalid = [
        "2026",
        "2026-1-2",
        "2026/01/02",
        "2025-02-29",
        "0000-01-01",
        "2026-01-02 ",
        "2026-01-02 24:00:00",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert parse_texts(spark, parse_day, expected) == expected


def test_parse_time_enforces_format_without_time_zone_conversion(spark):
    valid = {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)}
    invalid = [
        "2026-03-08",
        "2026-03-08T02:30:00",
        "2026-03-08 02:30:60",
        "2026-04-31 00:00:00",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "2026-03-08 02:30:00.5", "2026-03-08 02:30:00Z"]
    )
    assert parse_texts(spark, parse_time, expected) == expected
