"""The full model build: staging, data tests and mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.functions.columns import any_of, all_not_null
from coursetally.jobs.marts import build_mart
from coursetally.plans.quality.constraints import find_duplicate_keys
from coursetally.plans.staging.sales import stage_sales
from coursetally.schemas import REQUIRED_SALE_FIELDS
from coursetally.sources.warehouse import read_table, replace_table

STAGING_MODEL = "stg_course_sales"
MART_MODEL = "mart_daily_course_sales_mtd"
VIOLATIONS_TABLE = "stg_course_sales_violations"

# Data tests for the staging model.
UNIQUE_COLUMN = "order_id"
TESTS = [
    f"unique_{UNIQUE_COLUMN}",
    *(f"not_null_{column}" for column in REQUIRED_SALE_FIELDS),
]


def find_violations(staged_df: DataFrame) -> DataFrame:
    """Return violations per `test`: duplicate keys with their count `n`, and rows with a null required field."""
    null_checks = [F.col(column).isNull() for column in REQUIRED_SALE_FIELDS]
    failed_tests = F.array(
        *(
            F.when(is_null, test)
            for is_null, test in zip(null_checks, TESTS[1:], strict=True)
        )
    )
    null_violations = staged_df.filter(any_of(null_checks)).select(
        F.explode(failed_tests).alias("test"), "*"
    )
    duplicate_keys = find_duplicate_keys(staged_df, UNIQUE_COLUMN).withColumn(
        "test", F.lit(TESTS[0])
    )
    return null_violations.filter(all_not_null("test")).unionByName(
        duplicate_keys, allowMissingColumns=True
    )


def _build_model_report(spark: SparkSession, database: str) -> DataFrame:
    def summarise_model(name: str) -> DataFrame:
        model_df = spark.table(f"{database}.{name}")
        return model_df.select(
            F.lit(name), F.lit("model"), F.lit("built"), F.count("*")
        )

    violation_counts = (F.count_if(F.col("test") == test).alias(test) for test in TESTS)
    test_results = (
        spark.table(f"{database}.{VIOLATIONS_TABLE}")
        .agg(*violation_counts)
        .unpivot([], TESTS, "node", "n")
        .select(
            "node",
            F.lit("test"),
            F.when(F.col("n") == 0, "pass").otherwise("fail"),
            "n",
        )
    )
    report_df = (
        summarise_model(STAGING_MODEL)
        .union(test_results)
        .union(summarise_model(MART_MODEL))
    )
    return report_df.toDF("node", "kind", "status", "n_rows")


def build_sales_models(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Rebuild the staging model, its violations table and the mart, and return a build report.

    A failed data test does not drop rows or block the mart. The build fails if the mart's column
    types do not match the declared schema.
    """
    staging_table = f"{database}.{STAGING_MODEL}"
    replace_table(stage_sales(read_table(spark, source)), staging_table)
    replace_table(
        find_violations(spark.table(staging_table)), f"{database}.{VIOLATIONS_TABLE}"
    )
    build_mart(spark, staging_table, f"{database}.{MART_MODEL}")
    return _build_model_report(spark, database)
