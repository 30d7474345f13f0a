"""Skew-aware window operations that support keys too large for a single task.

A window partitioned by key needs one shuffle, but sends all of a key's rows to one task. The few hot
keys are therefore split from the rest, so only they incur the cost of a distributed sort.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursetally.functions.columns import ColumnOrName
from coursetally.operators import ordering
from coursetally.operators.sizing import repartition_by_size

# Session setting for the row count that a key's hash bucket must exceed to be considered hot.
HOT_KEY_ROWS_SETTING = "spark.coursetally.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 2_000

_NUM_HASH_BUCKETS = 2**16
_HOT_KEY_SHARE_DIVISOR = 10_000
_KEY_HASH_COLUMN = "_key_hash"


def _profile_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[Column | None, int]:
    """Return the hot key predicate (see `find_hot_keys`) and the number of rows with regular keys."""
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    buckets = df.groupBy(bucket.alias("bucket")).count()
    sizes = dict(
        buckets.groupBy(F.when(F.col("count") > row_threshold, F.col("bucket")))
        .sum("count")
        .collect()
    )
    n_small_bucket_rows = sizes.pop(None, 0)
    skew_threshold = sum(sizes.values()) / _HOT_KEY_SHARE_DIVISOR
    hot_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size > skew_threshold
    ]
    n_regular_rows = n_small_bucket_rows + sum(
        size for size in sizes.values() if size <= skew_threshold
    )
    return bucket.isin(hot_buckets) if hot_buckets else None, n_regular_rows


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A regular key is within the configured row threshold, or has at most 1/10,000 of the rows. Rows
    are counted by hash bucket, which bounds both the shuffle and the result collected to the driver.
    Keys that share a bucket with a hot key are also treated as hot.
    """
    return _profile_key_skew(df, keys)[0]


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows, repartitioned by key to bound task size, and hot-key rows (or None)."""
    is_hot, n_regular_rows = _profile_key_skew(df, keys)
    if is_hot is None:
        return repartition_by_size(df, keys, n_regular_rows), None
    return repartition_by_size(df.filter(~is_hot), keys, n_regular_rows), df.filter(
        is_hot
    )


@dataclass(frozen=True)
class KeyedWindowOps:
    """Ordered window operations that run in one task per key, or across many tasks if `sliced`."""

    key: Sequence[str]
    sliced: bool

    def with_previous(
        self,
        df: DataFrame,
        value_col: ColumnOrName,
        order_by: Sequence[ColumnOrName],
        output_col: str,
    ) -> DataFrame:
        """Add the last non-null value of `value_col` before each row."""
        if self.sliced:
            return ordering.with_previous(df, value_col, order_by, output_col, self.key)
        return df.withColumn(
            output_col,
            F.last(value_col, ignorenulls=True).over(self._rows_up_to(-1, order_by)),
        )

    def with_running_total(
        self,
        df: DataFrame,
        value_col: str,
        order_by: Sequence[ColumnOrName],
        output_col: str,
    ) -> DataFrame:
        """Add the running total of the non-null `value_col`, including the current row."""
        if self.sliced:
            return ordering.with_running_total(
                df, value_col, order_by, output_col, self.key
            )
        return df.withColumn(
            output_col, F.sum(value_col).over(self._rows_up_to(0, order_by))
        )

    def _rows_up_to(self, offset: int, order_by: Sequence[ColumnOrName]) -> WindowSpec:
        return (
            ordering.window_by_key(*self.key)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, offset)
        )


@dataclass(frozen=True)
class SharedSortWindowOps(KeyedWindowOps):
    """Window operations that run in one task per key and share a sort when their ordering matches.

    Spark re-sorts for every window that recomputes the key hash, so these read it from a column.
    """

    sliced: bool = False

    def with_key_hash(self, df: DataFrame) -> DataFrame:
        """Add the key hash column. Call this before the first window operation."""
        return df.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*self.key))

    def window(self, order_by: Sequence[ColumnOrName]) -> WindowSpec:
        """Return a window spec that lets other window functions reuse the same sort."""
        return Window.partitionBy(_KEY_HASH_COLUMN, *self.key).orderBy(*order_by)

    def _rows_up_to(self, offset: int, order_by: Sequence[ColumnOrName]) -> WindowSpec:
        return (
            super()
            ._rows_up_to(offset, order_by)
            .partitionBy(_KEY_HASH_COLUMN, *self.key)
        )


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, KeyedWindowOps], DataFrame],
) -> DataFrame:
    """Apply `transform` to regular and hot keys, each with its own window strategy, and union the results."""
    regular, hot = split_hot_keys(df, keys)
    result = transform(regular, KeyedWindowOps(keys, sliced=False))
    return (
        result
        if hot is None
        else result.union(transform(hot, KeyedWindowOps(keys, sliced=True)))
    )
