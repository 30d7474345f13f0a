from pyspark.sql import functions as F

from coursetally.operators.joins import null_safe_join
from tests.support import assert_rows, get_executed_plan


def test_null_join_keys_match(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("x", 3)], "key string, n int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), ("", "empty")], "key string, name string"
    )
    assert_rows(
        null_safe_join(df, lookup_df, ["key"], "left"),
        [(None, 1, "none"), ("", 2, "empty"), ("x", 3, None)],
    )
    assert_rows(null_safe_join(df, lookup_df, ["key"], "left_anti"), [("x", 3)])


def test_aqe_splits_skewed_partition_when_joining_to_aggregate(
    spark, configure, spread_out
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    join_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    assert "skew=true" in get_executed_plan(
        null_safe_join(df, df.groupBy("key").count(), ["key"])
    )
