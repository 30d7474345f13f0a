"""Strict parsers for price, date and timestamp strings.

A plain cast is too permissive for raw input: it trims whitespace, accepts `2026` as a date and loses
a third decimal place. These parsers return null unless the input matches the format exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from coursetally.schemas import PRICE_TYPE

_PRICE_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _cast_if_matching(text: Column, pattern: str, data_type: DataType) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_price(text: Column) -> Column:
    """Parse a price with an optional minus sign, up to 16 integer digits and up to two decimal places."""
    return _cast_if_matching(text, _PRICE_PATTERN, PRICE_TYPE)


def parse_day(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, discarding an optional `HH:mm:ss` time component."""
    return _cast_if_matching(text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?", DateType())


def parse_time(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp without a time zone."""
    return _cast_if_matching(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}", TimestampNTZType()
    )


def parse_precise_time(text: Column) -> Column:
    """Parse a timestamp with up to six fractional-second digits."""
    return _cast_if_matching(
        text, rf"{_DATE_PATTERN} {_TIME_PATTERN}(?:\.[0-9]{{1,6}})?", TimestampNTZType()
    )


PARSERS = {
    PRICE_TYPE: parse_price,
    DateType(): parse_day,
    TimestampNTZType(): parse_time,
}
