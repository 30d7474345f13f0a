"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import ColumnOrName
from coursetally.operators.ordering import window_by_key


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the rank filter within each input partition before the shuffle, so even a hot key
    shuffles only one row per partition.
    """
    row_number = F.row_number().over(window_by_key(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
