"""Load processed data into the warehouse, the dashboard tables and the activity log."""

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.functions.columns import too_long
from coursetally.functions.money import or_zero
from coursetally.functions.times import time_or_now
from coursetally.operators.evaluation import materialize, temporary_scratch
from coursetally.operators.joins import null_safe_join
from coursetally.operators.ordering import with_global_row_number
from coursetally.plans.quality.constraints import find_duplicate_keys
from coursetally.plans.sales.mart import filter_date_range
from coursetally.plans.sales.series import (
    densify_daily_sales,
    aggregate_valid_daily_sales,
)
from coursetally.plans.staging.visits import deduplicate_by_connection, stage_visits
from coursetally.schemas import (
    ACTIVITY_LOG_SCHEMA,
    ACTIVITY_TEXT_LIMITS,
    COURSE_TEXT_LIMITS,
    VISIT_TEXT_LIMITS,
)
from coursetally.sources.csv_files import read_mart_csv
from coursetally.sources.warehouse import (
    CatalogTarget,
    Target,
    Warehouse,
    create_table,
    read_table,
    replace_table,
)

logger = logging.getLogger(__name__)

LOADED, MISSING = "loaded", "missing"


def load_marts(
    spark: SparkSession,
    tables_by_file: Mapping[str, str],
    warehouse: Warehouse = CatalogTarget,
) -> dict[str, str]:
    """Overwrite tables from mart CSV files with inferred schemas, and return each table's load status.

    A missing file is reported and its table is left unchanged. Any other failure raises.
    """
    statuses = {}
    for path, table in tables_by_file.items():
        try:
            mart_df = read_mart_csv(spark, path)
        except FileNotFoundError:
            logger.warning("%s is missing, so %s stays as it is", path, table)
            statuses[table] = MISSING
            continue
        warehouse(table).recreate(mart_df, {})
        statuses[table] = LOADED
    return statuses


def load_dense_sales(
    orders: DataFrame,
    catalog: DataFrame,
    target: Target,
    rejects: str,
    start: date,
    end: date,
) -> None:
    """Recreate the dashboard sales table with one row per course and day in the date range.

    Courses whose ID exceeds the length limit are written to the `rejects` table with their daily sales.
    """
    daily_sales = aggregate_valid_daily_sales(filter_date_range(orders, start, end))
    courses = catalog.select("course_id")
    is_too_long = too_long(COURSE_TEXT_LIMITS)
    dense_sales = densify_daily_sales(
        daily_sales.filter(~is_too_long), courses.filter(~is_too_long), start, end
    )
    rejected_df = daily_sales.unionByName(courses, allowMissingColumns=True).filter(
        is_too_long
    )
    replace_table(rejected_df.withColumn("reason", F.lit("too_long")), rejects)
    target.recreate(dense_sales, COURSE_TEXT_LIMITS)


@temporary_scratch()
def load_visits(visits: DataFrame, target: Target, rejects: str) -> None:
    """Recreate the dashboard visits table with the first valid row per connection.

    Other rows are written to the `rejects` table with a `reason` of null_key, too_long or repeated_key.
    Exact duplicates of a loaded row are not recorded, since dropping them loses no data.
    """
    key_cols = ["connection_id"]
    reason = F.when(F.col("connection_id").isNull(), "null_key").when(
        too_long(VISIT_TEXT_LIMITS), "too_long"
    )
    # Most IDs are unique, so only rows with duplicate keys are sorted for deduplication.
    duplicate_keys = find_duplicate_keys(visits, *key_cols).select(
        *key_cols, F.lit("repeated_key").alias("reason")
    )
    tagged_df = null_safe_join(visits, duplicate_keys, key_cols, "left").withColumn(
        "reason", reason.otherwise(F.col("reason"))
    )
    tagged_df = materialize(tagged_df)
    is_duplicate = F.col("reason") == "repeated_key"
    deduplicated_df = materialize(
        deduplicate_by_connection(tagged_df.filter(is_duplicate))
    )
    rejected_duplicates = null_safe_join(
        tagged_df.filter(is_duplicate), deduplicated_df, tagged_df.columns, "left_anti"
    )

    replace_table(tagged_df.filter(~is_duplicate).union(rejected_duplicates), rejects)
    valid_df = tagged_df.filter(F.col("reason").isNull()).union(deduplicated_df)
    target.recreate(stage_visits(valid_df, "connection_hour"), VISIT_TEXT_LIMITS)


def append_activity(
    inbox: DataFrame, log_table: str, rejects: str, insert_time: datetime | None = None
) -> None:
    """Append actions to the activity log, assigning the next sequential IDs in `inbox_seq` order.

    Null timestamps are filled with `insert_time`, which defaults to now. Rows that exceed a length limit
    are appended to `rejects` and consume no ID. Not idempotent: a rerun appends every row again.
    """
    spark = inbox.sparkSession
    is_too_long = too_long(ACTIVITY_TEXT_LIMITS)
    create_table(spark, log_table, ACTIVITY_LOG_SCHEMA)
    rejected_df = inbox.filter(is_too_long).withColumn("reason", F.lit("too_long"))
    rejected_df.write.format("parquet").mode("append").saveAsTable(rejects)

    (last_id,) = read_table(spark, log_table).agg(or_zero(F.max("log_id"))).first()
    entries = with_global_row_number(
        inbox.filter(~is_too_long), ["inbox_seq"]
    ).withColumns(
        {
            "log_id": F.col("position") + last_id,
            "logged_at": F.coalesce("logged_at", time_or_now(insert_time)),
        }
    )
    entries.select(spark.table(log_table).columns).write.insertInto(log_table)
