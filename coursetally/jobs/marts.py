"""Build the month-to-date mart table and refresh it incrementally.

The mart is partitioned by month. Running totals reset each month, so any change to the payments
can be applied by overwriting only the affected partitions.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursetally.functions.columns import any_of
from coursetally.functions.times import DAY, date_literal, timestamp_ntz_literal
from coursetally.jobs.extracts import write_landing_partition, filter_by_sale_date
from coursetally.operators.evaluation import cached
from coursetally.operators.joins import null_safe_join
from coursetally.plans.journeys.users import summarise_users
from coursetally.plans.quality.audits import find_mart_differences
from coursetally.plans.sales import mart as plans
from coursetally.plans.sales.popularity import (
    rank_by_popularity,
    course_months,
    summarise_course_months,
)
from coursetally.plans.staging.changes import (
    get_affected_rows,
    apply_changes,
    get_latest_changes,
)
from coursetally.plans.staging.sales import filter_completed, stage_sales
from coursetally.schemas import SALES_MART_SCHEMA
from coursetally.session import shuffle_partitions
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Partitioning, Period, PeriodTable
from coursetally.sources.warehouse import Warehouse, read_table, replace_table

BY_MONTH = Partitioning("sale_date", "month")

# Serving table names that dashboards use to query the two marts.
SERVED_MART = "daily_course_sales_mtd"
SERVED_POPULARITY = "course_popularity_rank"


def open_mart(spark: SparkSession, table_name: str) -> PeriodTable:
    """Return a writable handle to a mart table, creating an empty table if it does not exist."""
    return PeriodTable(spark, table_name, BY_MONTH, create_as=SALES_MART_SCHEMA)


def read_mart(
    spark: SparkSession, table_name: str, since: date | None = None
) -> DataFrame:
    """Read the mart table. If `since` is given, prune partitions before that date's month."""
    mart_df = read_table(spark, table_name)
    if since is not None:
        mart_df = mart_df.filter(F.col(BY_MONTH.column) >= since.replace(day=1))
    return mart_df.select(SALES_MART_SCHEMA.names)


def require_types(df: DataFrame, expected_schema: StructType) -> None:
    """Raise TypeError if any column in `expected_schema` is missing from `df` or has a different type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise TypeError("; ".join(mismatches))


def build_mart(spark: SparkSession, source: str, mart: str) -> None:
    """Build the full month-to-date mart from a payments table, overwriting the existing mart."""
    mart_df = plans.build_sales_mart(stage_sales(read_table(spark, source)))
    require_types(mart_df, SALES_MART_SCHEMA)
    open_mart(spark, mart).replace_all(mart_df)


def build_user_summary(
    spark: SparkSession, visits: str, actions: str, payments: str, mart: str
) -> None:
    """Build the user summary mart with one row per user, overwriting the existing table."""
    replace_table(
        summarise_users(
            *(read_table(spark, name) for name in (visits, actions, payments))
        ),
        mart,
    )


def _refresh_popularity(mart: PeriodTable, popularity: str) -> None:
    """Refresh the totals in `<popularity>_months` for changed mart partitions, then rank all courses."""
    schema = course_months(mart.read()).schema
    monthly_totals = PeriodTable(
        mart.spark, f"{popularity}_months", Partitioning("month_start", "month"), schema
    )
    monthly_totals.derive(mart, course_months)
    replace_table(
        rank_by_popularity(summarise_course_months(monthly_totals.read())), popularity
    )


def daily_refresh(
    spark: SparkSession,
    source: str,
    landing: str,
    mart: str,
    popularity: str,
    run_date: date | None = None,
) -> None:
    """Run the nightly refresh, merging sales from the day before `run_date` into both marts.

    The day's rows are overwritten, so the job is idempotent and can be rerun for any past date.
    """
    run_date = run_date or date.today()
    yesterday = run_date - DAY
    extracted_df = write_landing_partition(
        filter_by_sale_date(read_table(spark, source), yesterday), landing, run_date
    )

    mart_table = open_mart(spark, mart)
    months = [yesterday.replace(day=1)]
    other_days_df = mart_table.read(months).filter(F.col("sale_date") != yesterday)
    daily_df = plans.aggregate_daily_sales(stage_sales(extracted_df))
    mart_table.replace(
        months,
        plans.compute_month_to_date(
            other_days_df.select(daily_df.columns).union(daily_df)
        ),
    )
    _refresh_popularity(mart_table, popularity)


def serve_marts(
    spark: SparkSession, mart: str, popularity: str, serving_warehouse: Warehouse
) -> None:
    """Overwrite both marts in the serving warehouse used by dashboards."""
    serving_warehouse(SERVED_MART).recreate(
        read_mart(spark, mart).drop("mtd_cumulative_sales_count"), {}
    )
    serving_warehouse(SERVED_POPULARITY).recreate(
        read_table(spark, popularity).drop("position"), {}
    )


def refresh_and_serve(
    spark: SparkSession,
    source: str,
    landing: str,
    mart: str,
    popularity: str,
    serving_warehouse: Warehouse,
    run_date: date | None = None,
) -> None:
    """Run the nightly job end to end: `daily_refresh`, then `serve_marts`.

    A failed load fails the job and preserves that table's existing rows; a rerun completes the load.
    """
    daily_refresh(spark, source, landing, mart, popularity, run_date)
    serve_marts(spark, mart, popularity, serving_warehouse)


def _filter_by_months(orders: DataFrame, months: Collection[Period]) -> DataFrame:
    """Filter payments to the given months, using date ranges to allow predicate pushdown."""
    sale_date = F.col("sale_date")
    month_starts = [
        date_literal(month_start) for month_start in months if month_start is not None
    ]
    in_months = any_of(
        sale_date.between(month_start, F.last_day(month_start))
        for month_start in month_starts
    )
    return orders.filter(
        in_months | sale_date.isNull() if None in months else in_months
    )


def _find_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the keys of added or changed mart rows, with a `row_state` of `new` or `restated`."""
    measures = F.struct(*plans.MART_MEASURES)
    old_df = before_df.select(*plans.MART_KEY, measures.alias("old"))
    row_state = (
        F.when(F.col("old").isNull(), "new").otherwise("restated").alias("row_state")
    )
    changed_df = null_safe_join(after_df, old_df, plans.MART_KEY, "left").filter(
        ~measures.eqNullSafe(F.col("old"))
    )
    return changed_df.select(*plans.MART_KEY, row_state)


def _backfill_label(recorded_from: datetime) -> str:
    return recorded_from.strftime("%Y%m%dT%H%M%S.%f")


def backfill_late_sales(
    spark: SparkSession,
    source: str,
    mart: str,
    restatements: str,
    recorded_from: datetime,
) -> None:
    """Rebuild the monthly mart partitions with sales recorded at or after `recorded_from`.

    Added and changed rows are logged in the `restatements` table. A rerun finds no differences
    and leaves the log unchanged.
    """
    orders = read_table(spark, source)
    mart_table = open_mart(spark, mart)
    late_sales = filter_completed(orders).filter(
        F.col("created_at") >= timestamp_ntz_literal(recorded_from)
    )
    months = BY_MONTH.periods_in(late_sales)
    with cached(
        plans.build_sales_mart(_filter_by_months(orders, months))
    ) as rebuilt_df:
        differences = _find_restatements(mart_table.read(months), rebuilt_df)
        BatchPartitionedTable(restatements).store(
            differences, _backfill_label(recorded_from)
        )
        mart_table.replace(months, rebuilt_df)


def read_backfilled_mart(
    spark: SparkSession, mart: str, restatements: str, recorded_from: datetime
) -> DataFrame:
    """Read the mart with each row's `row_state` for the given backfill: new, restated or same."""
    restatements_df = BatchPartitionedTable(restatements).read_delivery(
        spark, _backfill_label(recorded_from)
    )
    joined_df = null_safe_join(
        read_mart(spark, mart), restatements_df, plans.MART_KEY, "left"
    )
    return joined_df.fillna({"row_state": "same"})


def correct_mart(spark: SparkSession, source: str, changes: str, mart: str) -> None:
    """Rebuild the mart partitions for the old and new months of changed orders.

    `source` must hold the payments before the changes, as it is the only record of an order's old month.
    For successive batches, use `apply_change_feed`, which also keeps the payments in sync.
    """
    orders = read_table(spark, source)
    with cached(get_latest_changes(read_table(spark, changes))) as latest_changes:
        months = BY_MONTH.periods_in(
            filter_completed(get_affected_rows(orders, latest_changes))
        )
        corrected_orders = _filter_by_months(
            apply_changes(orders, latest_changes), months
        )
        open_mart(spark, mart).replace(months, plans.build_sales_mart(corrected_orders))


def audit_mart(spark: SparkSession, source: str, mart: str) -> DataFrame:
    """Return rows that differ between the stored mart and a full rebuild; empty if it is up to date."""
    rebuilt_df = plans.build_sales_mart(stage_sales(read_table(spark, source)))
    return find_mart_differences(read_mart(spark, mart), rebuilt_df)


def export_by_date(mart: DataFrame, path: str) -> None:
    """Overwrite `path` with the mart partitioned by `sale_date`, removing any stale partitions."""
    # Range partitioning by date and course keeps the file count per date low while splitting skewed dates.
    partitioned_df = mart.repartitionByRange(
        shuffle_partitions(mart.sparkSession), *plans.MART_KEY
    )
    sorted_df = partitioned_df.sortWithinPartitions(*plans.MART_KEY)
    writer = sorted_df.write.option("partitionOverwriteMode", "static").partitionBy(
        "sale_date"
    )
    writer.mode("overwrite").parquet(path)


def read_date_range(
    spark: SparkSession, path: str, start: date, end: date
) -> DataFrame:
    """Read a date range from the output of `export_by_date`, pruning all other partitions."""
    mart_df = (
        spark.read.schema(SALES_MART_SCHEMA)
        .parquet(path)
        .select(SALES_MART_SCHEMA.names)
    )
    return plans.filter_date_range(mart_df, start, end)
