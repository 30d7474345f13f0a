"""Row numbers, running totals and previous values over groups of any size.

A window function sorts each group in a single task. These operators instead use Spark's distributed
sort to split the data into range partitions (slices). Each slice is processed independently, then
combined with an aggregate of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursetally.functions.columns import ColumnOrName, as_column, all_not_null
from coursetally.functions.money import or_zero
from coursetally.operators.evaluation import truncate_lineage
from coursetally.operators.joins import null_safe_join


def window_by_key(*key_cols: str) -> WindowSpec:
    """Return a window partitioned by key, for keys whose rows fit in one task.

    The key's hash is sorted first because Spark's fast prefix comparison covers only eight bytes,
    and ids share a common prefix.
    """
    return Window.partitionBy(F.xxhash64(*key_cols), *key_cols)


def _sort_and_pin_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort and checkpoint, since recomputing the sort could change the partition boundaries.

    Ties are broken by input partition id, so even duplicate rows are spread across slices.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return truncate_lineage(sorted_df.drop("_origin").withColumns(position_cols))


def _preceding_partitions_window(within: Sequence[str] = ()) -> WindowSpec:
    return (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_window(within: Sequence[str], frame_end: int) -> WindowSpec:
    window = Window.partitionBy("_slice", *within).orderBy("_serial")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _with_slice_prefix_aggregate(
    sorted_df: DataFrame, within: Sequence[str], slice_agg: Column, prefix_agg: Column
) -> DataFrame:
    """Add `_carried` by applying `prefix_agg` to the group's `_summary` values from preceding slices."""
    # Only a slice's first group can start in an earlier slice, so this is at most one row per partition.
    prefix_df = (
        sorted_df.groupBy("_slice", *within)
        .agg(slice_agg.alias("_summary"))
        .select(
            "_slice",
            *within,
            prefix_agg.over(_preceding_partitions_window(within)).alias("_carried")
        )
        .filter(all_not_null("_carried"))
    )
    return null_safe_join(
        sorted_df, F.broadcast(prefix_df), ["_slice", *within], "left"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a global row number starting at 1. The result is also sorted by `order_by`."""
    sorted_df = _sort_and_pin_partitions(df, order_by)
    preceding_count = or_zero(F.sum("_rows").over(_preceding_partitions_window()))
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets_df = (
        sorted_df.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select("_slice", (preceding_count - F.col("_first")).alias("_offset"))
    )
    row_number = F.col("_serial") + F.col("_offset") + 1
    return sorted_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of the non-null column `value_col` per group, including the current row."""
    sorted_df = _sort_and_pin_partitions(df, [*within, *order_by])
    running_total = F.sum(value_col).over(_slice_window(within, 0)) + or_zero(
        "_carried"
    )
    with_prefix_df = _with_slice_prefix_aggregate(
        sorted_df, within, F.sum(value_col), F.sum("_summary")
    )
    return with_prefix_df.select(*df.columns, running_total.alias(output_col))


def with_previous(
    df: DataFrame,
    value_col: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the last non-null value of `value_col` preceding each row within its group."""
    sorted_df = _sort_and_pin_partitions(df, [*within, *order_by])
    last_in_slice = F.max_by(
        value_col, F.when(as_column(value_col).isNotNull(), F.col("_serial"))
    )
    previous_value = F.coalesce(
        F.last(value_col, ignorenulls=True).over(_slice_window(within, -1)), "_carried"
    )
    with_prefix_df = _with_slice_prefix_aggregate(
        sorted_df, within, last_in_slice, F.last("_summary", ignorenulls=True)
    )
    return with_prefix_df.select(*df.columns, previous_value.alias(output_col))


def with_rank(
    df: DataFrame, metric_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by `metric_col` in descending order within each group. Ties share a rank."""
    counts_df = df.groupBy(*within, metric_col).agg(F.count("*").alias("_tied"))
    cumulative_df = with_running_total(
        counts_df, "_tied", [F.desc(metric_col)], "_through", within
    )
    ranks_df = cumulative_df.select(
        *within, metric_col, (F.col("_through") - F.col("_tied") + 1).alias(output_col)
    )
    return null_safe_join(df, ranks_df, [*within, metric_col])
