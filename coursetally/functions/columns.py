"""Small helpers for working with columns."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in names)


def too_long(max_lengths: Mapping[str, int]) -> Column:
    """Return true where any column exceeds its maximum length in code points. Never returns null."""
    is_too_long = any_of(
        F.length(name) > max_length for name, max_length in max_lengths.items()
    )
    return F.coalesce(is_too_long, F.lit(False))


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key with ORDER BY ... NULLS LAST semantics, for use with `min` and `max`."""
    fields = []
    for name in names:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)
