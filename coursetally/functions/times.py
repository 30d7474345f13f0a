"""Calendar arithmetic on dates and timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc` and `unix_micros` convert through the session time zone, which shifts wall-clock times
around daylight saving transitions. These expressions avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursetally.functions.columns import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, treating a date as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal. `lit` fails for years before 1000, which can occur in mistyped source dates."""
    return F.expr(f"DATE '{day.isoformat()}'")


def day_or_today(day: date | None) -> Column:
    return F.current_date() if day is None else date_literal(day)


def time_or_now(moment: datetime | None) -> Column:
    return F.localtimestamp() if moment is None else timestamp_ntz_literal(moment)


def day_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def week_start(moment: ColumnOrName) -> Column:
    """Truncate to the start of the week (Monday)."""
    return F.trunc(day_of(moment), "week")


def month_start(moment: ColumnOrName) -> Column:
    return F.trunc(day_of(moment), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return an index that increments by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def shift_timestamp(
    moment: ColumnOrName,
    days: Column | int = 0,
    hours: Column | int = 0,
    minutes: Column | int = 0,
) -> Column:
    """Add an offset to a timestamp, treating a date as midnight."""
    offset = F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes))
    return as_column(moment).cast("timestamp_ntz") + offset


def units_between(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole `unit` intervals between two timestamps."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def time_bucket(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    return units_between(timestamp_ntz_literal(datetime.min), moment, width)


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp for a `time_bucket` index."""
    return timestamp_ntz_literal(datetime.min) + F.lit(width) * as_column(bucket)


def hour_start(moment: ColumnOrName) -> Column:
    return time_bucket_start(time_bucket(moment, HOUR), HOUR)


def in_date_range(moment: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Return true for timestamps within the inclusive date range. Supports predicate pushdown."""
    return as_column(moment).between(
        timestamp_ntz_literal(start_date),
        timestamp_ntz_literal(datetime.combine(end_date, time.max)),
    )


def in_dates(date_column: ColumnOrName, days: Iterable[date]) -> Column:
    return as_column(date_column).isin([date_literal(day) for day in days])
