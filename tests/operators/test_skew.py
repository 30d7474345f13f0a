from pyspark.sql import functions as F

from coursetally.operators.skew import apply_with_skew_handling, split_hot_keys
from tests.support import get_executed_plan


def numbered(rows, history):
    return history.with_running_total(rows, "one", ["one"], "n")


def test_split_hot_keys_isolates_all_rows_of_hot_keys_including_null(spark):
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, "shared").when(
        remainder == 1, F.col("id").cast("string")
    )
    non_hot_df, hot_df = split_hot_keys(
        spark.range(30_000).select(key.alias("key")), ["key"]
    )
    hot_key_counts = dict(hot_df.groupBy("key").count().collect())
    assert hot_key_counts["shared"] == hot_key_counts[None] == 10_000
    assert non_hot_df.count() == 30_000 - sum(hot_key_counts.values()) > 9_990


def test_uniform_keys_require_single_shuffle(spark):
    df = spark.range(30_000).select(
        (F.col("id") % 100).alias("key"), F.lit(1).alias("one")
    )
    assert (
        get_executed_plan(apply_with_skew_handling(df, ["key"], numbered)).count(
            "Exchange"
        )
        == 1
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, spread_out):
    duplicates_df = spark.range(0, 16_000, 1, 16).select(
        F.lit("shared").alias("key"), F.lit(1).alias("one")
    )
    result_df = apply_with_skew_handling(duplicates_df, ["key"], numbered).select(
        "n", F.spark_partition_id().alias("task")
    )
    rows = result_df.collect()
    assert sorted(row.n for row in rows) == list(range(1, 16_001))
    assert len({row.task for row in rows}) >= 4
