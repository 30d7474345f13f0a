"""Exact monetary sums and their ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursetally.functions.columns import ColumnOrName, as_column
from coursetally.schemas import AMOUNT_TYPE


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum amounts with cent precision, returning null if all amounts are null."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts with cent precision, treating nulls as 0."""
    return or_zero(total(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the floating-point quotient, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
