"""Jobs that ingest raw CSV files of payments and visits.

A job fails before writing anything if an input is missing or paths overlap. Malformed lines are
quarantined in Parquet with their file name and rejection reason; with `strict`, the job fails on
the first malformed line instead.
"""

from collections.abc import Mapping
from itertools import permutations
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import total
from coursetally.operators.evaluation import cached, temporary_scratch
from coursetally.plans.sales import mart
from coursetally.plans.sales.popularity import build_popularity_mart
from coursetally.plans.staging.sales import stage_sales
from coursetally.plans.staging.visits import stage_visits
from coursetally.plans.traffic.hours import rank_hours, aggregate_hourly_traffic
from coursetally.schemas import ORDERS_SCHEMA, VISITS_SCHEMA
from coursetally.sources.csv_files import (
    ParsedCsvBatch,
    list_input_files,
    read_delivery,
    write_mart_csv,
)
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.warehouse import replace_table


def _require_disjoint_paths(*paths: str) -> None:
    """Raise if any path equals or is nested under another, since outputs are fully overwritten."""
    for child, parent in permutations(paths, 2):
        if PurePosixPath(child).is_relative_to(parent):
            raise ValueError(
                f"{child} lies in {parent}; inputs and outputs need paths of their own"
            )


def _quarantine_malformed_lines(
    batches: Mapping[str, ParsedCsvBatch], quarantine: str, strict: bool
) -> None:
    """Overwrite each batch's quarantine directory with its malformed lines."""
    if strict:
        for batch in batches.values():
            batch.require_well_formed()
    for name, batch in batches.items():
        rejects = batch.rejects.filter("false") if strict else batch.rejects
        rejects.write.mode("overwrite").parquet(f"{quarantine}/{name}")


@temporary_scratch()
def stage_sales_files(
    spark: SparkSession,
    orders_csv: str,
    table: str,
    quarantine: str,
    strict: bool = False,
) -> None:
    """Overwrite a staging table with typed payments of all statuses."""
    _require_disjoint_paths(orders_csv, quarantine)
    orders = read_delivery(spark, orders_csv, ORDERS_SCHEMA)
    _quarantine_malformed_lines({"orders": orders}, quarantine, strict)
    replace_table(stage_sales(orders.rows), table)


@temporary_scratch()
def stage_visit_files(
    spark: SparkSession,
    visits_csv: str,
    table: str,
    quarantine: str,
    strict: bool = False,
) -> None:
    """Overwrite a staging table with typed visits, including the hour of each visit."""
    _require_disjoint_paths(visits_csv, quarantine)
    visits = read_delivery(spark, visits_csv, VISITS_SCHEMA)
    _quarantine_malformed_lines({"visits": visits}, quarantine, strict)
    replace_table(stage_visits(visits.rows), table)


@temporary_scratch()
def traffic_and_sales(
    spark: SparkSession,
    visits_csv: str,
    orders_csv: str,
    traffic_out: str,
    sales_out: str,
    quarantine: str,
    strict: bool = False,
) -> None:
    """Write the hourly traffic mart (busiest hour first) and the month-to-date mart as CSV."""
    _require_disjoint_paths(visits_csv, orders_csv, traffic_out, sales_out, quarantine)
    visits = read_delivery(spark, visits_csv, VISITS_SCHEMA)
    orders = read_delivery(spark, orders_csv, ORDERS_SCHEMA)
    _quarantine_malformed_lines(
        {"visits": visits, "orders": orders}, quarantine, strict
    )
    traffic = rank_hours(
        aggregate_hourly_traffic(visits.rows), "total_visits", "visit_hour"
    )
    write_mart_csv(traffic.orderBy("position").drop("position"), traffic_out)
    write_mart_csv(
        mart.compute_sorted_month_to_date(mart.aggregate_daily_sales(orders.rows)),
        sales_out,
    )


@temporary_scratch()
def course_analytics(
    spark: SparkSession,
    orders_csv: str,
    daily_out: str,
    popularity_out: str,
    quarantine: str,
    strict: bool = False,
) -> None:
    """Write daily sales with month-to-date revenue, and the popularity ranking, as CSV."""
    _require_disjoint_paths(orders_csv, daily_out, popularity_out, quarantine)
    orders = read_delivery(spark, orders_csv, ORDERS_SCHEMA)
    _quarantine_malformed_lines({"orders": orders}, quarantine, strict)
    with cached(mart.aggregate_daily_sales(orders.rows)) as daily_sales:
        write_mart_csv(
            mart.compute_sorted_month_to_date(daily_sales).drop(
                "mtd_cumulative_sales_count"
            ),
            daily_out,
        )
        write_mart_csv(build_popularity_mart(daily_sales), popularity_out)


@temporary_scratch()
def load_new_sales_files(
    spark: SparkSession, folder: str, table: str, quarantine: str, ledger: str
) -> int:
    """Incrementally load payment files added to `folder` since the last run and return the run number.

    Typed rows are appended to `table` and malformed lines to the `quarantine` table, with their file name.
    A run commits by recording its file names (or a null if there were none) in the `ledger` table. A run
    that fails before committing is retried with the same run number, overwriting its partial output.
    """
    new_files, run_no = list_input_files(spark, folder), 1
    if spark.catalog.tableExists(ledger):
        loaded_files = BatchPartitionedTable(ledger).read(spark)
        new_files = new_files.join(loaded_files, "file_name", "left_anti")
        run_no += loaded_files.agg(F.max("run_no")).first()[0] or 0
    file_names = [row.file_name for row in new_files.collect()]

    orders = read_delivery(spark, folder, ORDERS_SCHEMA, only=file_names)
    BatchPartitionedTable(quarantine).store(orders.rejects, str(run_no))
    BatchPartitionedTable(table).store(orders.rows_with_file, str(run_no))
    file_name_column = F.explode_outer(F.lit(file_names).cast("array<string>")).alias(
        "file_name"
    )
    BatchPartitionedTable(ledger).store(
        spark.range(1).select(file_name_column, F.lit(run_no).alias("run_no")),
        str(run_no),
    )
    return run_no


def report_loaded_files(
    spark: SparkSession, table: str, quarantine: str, ledger: str
) -> DataFrame:
    """Return load statistics and the run number for each file ingested by `load_new_sales_files`."""
    staged_stats = (
        BatchPartitionedTable(table)
        .read(spark)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("staged_rows"),
            total("price").alias("total_price"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    rejects_by_file = BatchPartitionedTable(quarantine).read(spark).groupBy("file_name")
    count_columns = ["staged_rows", "quarantined_lines"]
    return (
        BatchPartitionedTable(ledger)
        .read(spark)
        .filter(all_not_null("file_name"))
        .join(staged_stats, "file_name", "left")
        .join(
            rejects_by_file.agg(F.count("*").alias("quarantined_lines")),
            "file_name",
            "left",
        )
        .fillna(0, count_columns)
        .select(
            "file_name",
            "run_no",
            *count_columns,
            "total_price",
            "first_sale_date",
            "last_sale_date",
        )
    )
