"""Run jobs against a directory of raw tables. Each writes to a new workspace and reads its result back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coursetally.functions.times import DAY
from coursetally.jobs import extracts, loads, marts, models, traffic
from coursetally.plans.sales.mart import (
    aggregate_daily_sales,
    compute_sorted_month_to_date,
    build_sales_mart,
    get_sales_trend,
)
from coursetally.plans.staging.sales import stage_sales
from coursetally.report_dates import RECENT_START, REPORT_DATE, REPORT_START
from coursetally.schemas import SALES_MART_SCHEMA
from coursetally.sources.csv_files import read_mart_csv, write_mart_csv
from coursetally.sources.datasets import load, register_table
from coursetally.sources.warehouse import CatalogTarget, read_table
from coursetally.sources.workspace import Workspace


def _create_orders_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, str]:
    """Create a workspace with the payments table registered, and return it with the table name."""
    workspace = Workspace.create(spark)
    return workspace, register_table(
        spark, data_dir, "course_orders", workspace.table("course_orders")
    )


def _build_mart(spark: SparkSession, data_dir: str) -> str:
    workspace, source = _create_orders_workspace(spark, data_dir)
    marts.build_mart(spark, source, workspace.table(models.MART_MODEL))
    return workspace.table(models.MART_MODEL)


def staged_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments table from the catalog and return the staged rows."""
    _, source = _create_orders_workspace(spark, data_dir)
    return stage_sales(read_table(spark, source))


def mart_daily_course_sales_mtd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the mart table of daily and month-to-date revenue and sales counts per course."""
    return marts.read_mart(spark, _build_mart(spark, data_dir))


def sales_trend_report(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Build the mart and return each course's revenue trend from `start` onwards."""
    mart_df = marts.read_mart(spark, _build_mart(spark, data_dir), since=start)
    return get_sales_trend(mart_df, start, as_of)


def sales_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full model build and return its report, covering two models and four data tests."""
    workspace, source = _create_orders_workspace(spark, data_dir)
    return models.build_sales_models(spark, source, workspace.database)


def date_partitioned_mart(
    spark: SparkSession,
    data_dir: str,
    start: date = RECENT_START,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Export the full mart partitioned by date, and read back a date range."""
    path = Workspace.create(spark).path("mart_by_date")
    marts.export_by_date(build_sales_mart(load(spark, data_dir, "course_orders")), path)
    return marts.read_date_range(spark, path, start, end)


def mart_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart to CSV files with headers and read it back."""
    path = Workspace.create(spark).path("mart_csv")
    write_mart_csv(
        compute_sorted_month_to_date(
            aggregate_daily_sales(load(spark, data_dir, "course_orders"))
        ),
        path,
    )
    return read_mart_csv(spark, path, SALES_MART_SCHEMA)


def extract_sold_yesterday(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Extract payments whose sale date is the day before `run_date` to the landing zone, and return them."""
    orders = extracts.filter_by_sale_date(
        load(spark, data_dir, "course_orders"), run_date - DAY
    )
    return extracts.write_landing_partition(
        orders, Workspace.create(spark).path("landing"), run_date
    )


def extract_recorded_yesterday(
    spark: SparkSession, data_dir: str, run_date: date | None = REPORT_DATE
) -> DataFrame:
    """Extract payments recorded on the day before `run_date` to the landing zone, and return them."""
    workspace, source = _create_orders_workspace(spark, data_dir)
    return extracts.extract_recorded_yesterday(
        spark, source, workspace.path("landing"), run_date
    )


def dense_sales_table_load(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Load the dashboard sales table: one row per course and day, with running totals that never reset."""
    workspace = Workspace.create(spark)
    target = CatalogTarget(workspace.table("dashboard_sales"))
    orders = load(spark, data_dir, "course_orders")
    catalog = load(spark, data_dir, "course_catalog")
    loads.load_dense_sales(
        orders, catalog, target, workspace.table("rejects"), start, end
    )
    return target.read(spark)


def connection_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard visits table: one valid row per connection, with its connection hour."""
    workspace = Workspace.create(spark)
    target = CatalogTarget(workspace.table("dashboard_visits"))
    loads.load_visits(
        load(spark, data_dir, "user_connections"), target, workspace.table("rejects")
    )
    return target.read(spark)


def approx_course_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's monthly and all-time reach from stored daily sketches."""
    sketch_table = Workspace.create(spark).table("audience_sketches")
    visits = load(spark, data_dir, "user_connections")
    traffic.store_audience_sketches(
        visits, load(spark, data_dir, "course_catalog"), "history", sketch_table
    )
    return traffic.read_course_reach(spark, sketch_table)


def user_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the summary table of visits, logged actions and purchases, with one row per user."""
    workspace = Workspace.create(spark)
    table_names = ("user_connections", "activity_log", "course_orders")
    sources = (
        register_table(spark, data_dir, name, workspace.table(name))
        for name in table_names
    )
    marts.build_user_summary(spark, *sources, workspace.table("user_summary"))
    return read_table(spark, workspace.table("user_summary"))
