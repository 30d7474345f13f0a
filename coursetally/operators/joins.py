"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_of


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on shared key columns using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only when both sides of the join
    read directly from their own shuffle. A regular join to an aggregate reuses the aggregate's
    shuffle and is never split, whereas a null-safe join always can be. Spark still broadcasts
    `right_df` when its runtime size allows.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
