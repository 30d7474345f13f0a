"""Incremental extracts that write each day's payments to a separate landing partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.functions.times import DAY, in_date_range
from coursetally.sources.warehouse import read_table


def filter_by_sale_date(orders: DataFrame, day: date) -> DataFrame:
    return orders.filter(F.col("sale_date") == day)


def filter_by_recorded_date(orders: DataFrame, day: date) -> DataFrame:
    """Return payments recorded on `day`, including late arrivals. Use `sale_date` if `created_at` is null."""
    fallback_condition = F.col("created_at").isNull() & (F.col("sale_date") == day)
    return orders.filter(in_date_range("created_at", day, day) | fallback_condition)


def write_landing_partition(df: DataFrame, landing: str, run_date: date) -> DataFrame:
    """Overwrite the `run_date` partition under `landing`, even if `df` is empty, and read it back."""
    partition_path = f"{landing}/run_date={run_date}"
    df.write.mode("overwrite").parquet(partition_path)
    return df.sparkSession.read.schema(df.schema).parquet(partition_path)


def extract_recorded_yesterday(
    spark: SparkSession, source: str, landing: str, run_date: date | None = None
) -> DataFrame:
    """Extract payments recorded the day before `run_date` (default: today) to the landing zone."""
    run_date = run_date or date.today()
    return write_landing_partition(
        filter_by_recorded_date(read_table(spark, source), run_date - DAY),
        landing,
        run_date,
    )
