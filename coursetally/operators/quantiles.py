"""Exact order statistics without shuffling a group's values into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetally.operators.joins import null_safe_join
from coursetally.operators.ordering import with_running_total


def _compute_rank_ranges(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank range and the group size `n`."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    ranked = with_running_total(
        value_counts, "count", [value_col], "_through", group_by
    )
    return null_safe_join(
        ranked, ranked.groupBy(*group_by).agg(F.sum("count").alias("n")), group_by
    )


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("_through") - F.col("count") + 1, F.col("_through"))


def exact_median(df: DataFrame, value_col: str, group_by: Sequence[str]) -> DataFrame:
    """Compute the count `n` and exact `median` of each group's non-null values."""
    is_lower = _contains_rank(F.expr("(n + 1) div 2"))
    is_upper = _contains_rank(F.expr("n div 2 + 1"))
    return (
        _compute_rank_ranges(df, value_col, group_by)
        .filter(is_lower | is_upper)
        .groupBy(*group_by, "n")
        .agg(F.avg(value_col).alias("median"))
    )


def exact_percentiles(
    df: DataFrame, value_col: str, group_by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the nearest-rank percentile for each group and `pct`, with the non-null count `n`."""
    return (
        _compute_rank_ranges(df, value_col, group_by)
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(_contains_rank(F.expr("greatest(1, (n * pct + 99) div 100)")))
        .select(*group_by, "pct", "n", value_col)
    )
