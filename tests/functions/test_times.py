from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from coursetally.functions import times


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2026, 3, 8, 2, 44, 59, 999999),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59),
    ]
    bucket_width = timedelta(minutes=15)
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "at timestamp_ntz"
    ).select(
        "at",
        times.hour_start("at"),
        times.time_bucket_start(times.time_bucket("at", bucket_width), bucket_width),
        times.shift_timestamp("at", days=-1, hours=2, minutes=3),
    )
    for ts, hour, bucket_start, shifted in df.collect():
        assert hour == ts.replace(minute=0, second=0, microsecond=0)
        assert bucket_start == hour + (ts - hour) // bucket_width * bucket_width
        assert shifted == ts + timedelta(days=-1, hours=2, minutes=3)


def test_none_defaults_to_current_date_and_time(spark):
    df = spark.range(1).select(
        times.day_or_today(None) == F.current_date(),
        times.time_or_now(None) == F.localtimestamp(),
        times.day_or_today(date(2026, 1, 2)),
    )
    assert tuple(df.first()) == (True, True, date(2026, 1, 2))
