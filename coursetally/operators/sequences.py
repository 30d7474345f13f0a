"""Consecutive event pairs and state runs (gaps and islands) per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.operators.skew import KeyedWindowOps, apply_with_skew_handling


def consecutive_pairs(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Return each key's pairs of consecutive events that are at most `max_gap` apart.

    Events are ordered by the non-null `time_col` and then by `tiebreakers`. The result contains the
    key and two structs of these columns, `earlier` and `later`.
    """
    order_by = [time_col, *tiebreakers]

    def build_pairs(df: DataFrame, window_ops: KeyedWindowOps) -> DataFrame:
        return (
            window_ops.with_previous(df, F.struct(*order_by), order_by, "earlier")
            .filter(F.col(time_col) - F.col("earlier")[time_col] <= F.lit(max_gap))
            .select(key, "earlier", F.struct(*order_by).alias("later"))
        )

    return apply_with_skew_handling(events.select(key, *order_by), [key], build_pairs)


def collapse_state_runs(
    events: DataFrame, key: str, sequence_col: str, state_col: str, time_col: str
) -> DataFrame:
    """Collapse each key's consecutive events with the same state into runs, using null-safe equality.

    `sequence_col` orders a key's events; rows that share a sequence number are assumed to be exact
    duplicates and count once. Returns the key, the 1-based `run_no`, the state, `run_start` (the
    non-null `time_col` of the run's first event), `next_start` and `run_length`.
    """
    # Wrap the state in a struct so that nulls are treated like any other value.
    state_struct = F.struct(state_col)
    run_start_flag = (~state_struct.eqNullSafe(F.col("_before"))).cast("int")

    def build_runs(df: DataFrame, window_ops: KeyedWindowOps) -> DataFrame:
        lagged = window_ops.with_previous(
            df.distinct(), state_struct, [sequence_col], "_before"
        )
        flagged = lagged.withColumn("_starts", run_start_flag)
        collapsed = (
            window_ops.with_running_total(flagged, "_starts", [sequence_col], "run_no")
            .groupBy(key, "run_no", state_col)
            .agg(
                F.min_by(time_col, sequence_col).alias("run_start"),
                F.count("*").alias("run_length"),
            )
        )
        return window_ops.with_previous(
            collapsed, "run_start", [F.desc("run_no")], "next_start"
        )

    runs = apply_with_skew_handling(
        events.select(key, sequence_col, state_col, time_col), [key], build_runs
    )
    return runs.select(
        key, "run_no", state_col, "run_start", "next_start", "run_length"
    )
