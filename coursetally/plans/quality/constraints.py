"""Constraint checks for keys, nulls, formats and string lengths."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursetally.functions.columns import all_not_null, too_long
from coursetally.operators.joins import null_safe_join
from coursetally.sources.csv_lines import parse_error_columns, parse_lines


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null keys with their row count `n`."""
    key_counts = df.filter(all_not_null(key)).groupBy(key).agg(F.count("*").alias("n"))
    return key_counts.filter(F.col("n") > 1)


def count_duplicate_key_versions(df: DataFrame, key: str) -> DataFrame:
    """Return `find_duplicate_keys` plus `n_versions`, the distinct row count; 1 means exact duplicates."""
    return (
        df.filter(all_not_null(key))
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("n"), F.count("*").alias("n_versions"))
        .filter(F.col("n") > 1)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count `n` for each `column_name` that has nulls."""
    null_counts = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    )
    return null_counts.unpivot([], list(columns), "column_name", "n").filter(
        F.col("n") > 0
    )


def count_schema_violations(data_lines: DataFrame, schema: StructType) -> DataFrame:
    """Count incomplete CSV lines, parse errors and valid lines per `file_name`."""
    return (
        parse_lines(data_lines, schema)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(~F.col("complete")).alias("incomplete_lines"),
            *(
                F.count_if(error_col).alias(error_col)
                for error_col in parse_error_columns(schema)
            ),
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
        )
    )


def find_load_violations(
    incoming: DataFrame, stored: DataFrame, key: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per incoming row and violated constraint, identified by `reason`.

    The reasons are `null_key`, `repeated_key`, `stored_key` and `too_long`.
    """
    keys = incoming.select(key, F.lit(False).alias("_stored")).union(
        stored.select(key, F.lit(True))
    )
    key_conflicts = (
        keys.filter(all_not_null(key))
        .groupBy(key)
        .agg(
            F.count_if(~F.col("_stored")).alias("_incoming"),
            F.max("_stored").alias("_stored"),
        )
        .filter(F.col("_incoming") > F.when(F.col("_stored"), 0).otherwise(1))
    )
    reasons = F.array(
        F.when(F.col(key).isNull(), "null_key"),
        F.when(F.col("_incoming") > 1, "repeated_key"),
        F.when(F.col("_stored"), "stored_key"),
        F.when(too_long(max_lengths), "too_long"),
    )
    return (
        null_safe_join(incoming, key_conflicts, [key], "left")
        .select(*incoming.columns, F.explode(reasons).alias("reason"))
        .filter(all_not_null("reason"))
    )
