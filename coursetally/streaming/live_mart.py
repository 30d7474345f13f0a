"""A month-to-date mart loaded from the source table for closed days and from sale events for open days.

The last closed date is committed with every write, so no day is counted from both the batch and the
streaming input. Concurrent writers are not supported: run the nightly job between stream runs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursetally.functions.times import DAY, date_literal
from coursetally.jobs.extracts import filter_by_sale_date
from coursetally.jobs.marts import BY_MONTH
from coursetally.plans.sales import mart as plans
from coursetally.plans.staging import events
from coursetally.plans.staging.sales import filter_completed
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import PeriodTable
from coursetally.sources.warehouse import read_table
from coursetally.streaming.runner import Batch, StreamRun

_CLOSED_THROUGH = "closed_through"


def _with_mtd_totals(daily_sales: DataFrame, closed_through: date) -> DataFrame:
    fed_by = F.when(
        F.col("sale_date") <= date_literal(closed_through), "batch"
    ).otherwise("stream")
    return plans.compute_month_to_date(daily_sales).select(
        *plans.MART_KEY, fed_by.alias("fed_by"), *plans.MART_MEASURES
    )


def _open_mart(spark: SparkSession, mart: str) -> tuple[PeriodTable, date]:
    table = PeriodTable(spark, mart, BY_MONTH)
    if _CLOSED_THROUGH not in table.marks:
        raise ValueError(f"{mart} has no closed days; build it with start_live_mart")
    return table, date.fromisoformat(table.marks[_CLOSED_THROUGH])


def start_live_mart(
    spark: SparkSession, source: str, mart: str, closed_through: date
) -> None:
    """Backfill a new live mart with payments through `closed_through`. The stream loads later days."""
    closed_payments = read_table(spark, source).filter(
        F.col("sale_date") <= date_literal(closed_through)
    )
    mart_df = _with_mtd_totals(
        plans.aggregate_daily_sales(closed_payments), closed_through
    )
    table = PeriodTable(spark, mart, BY_MONTH, create_as=mart_df.schema)
    if table.marks.keys() - {_CLOSED_THROUGH}:
        raise ValueError(
            f"{mart} already holds streamed sales, which a new start would lose"
        )
    table.replace_all(mart_df, {_CLOSED_THROUGH: str(closed_through)})


def update_live_mart(
    messages: DataFrame, mart: str, quarantine_table: str, run: StreamRun
) -> StreamingQuery:
    """Merge sale events into the mart, ignoring those for closed days."""
    quarantine = BatchPartitionedTable(quarantine_table)

    def merge_sales(batch: Batch) -> None:
        table, closed_through = _open_mart(batch.spark, mart)
        if batch.is_applied_to(table):
            return
        quarantine.store(events.set_aside(batch.rows), batch.label)
        is_open = F.col("sale_date") > date_literal(closed_through)
        sales = filter_completed(events.filter_valid_events(batch.rows)).filter(is_open)
        months = BY_MONTH.periods_in(sales)
        daily_sales = plans.merge_daily_sales(
            table.read(months), plans.aggregate_daily_sales(sales)
        )
        table.replace(
            months, _with_mtd_totals(daily_sales, closed_through), batch.marks
        )

    decoded = events.clear_valid_payloads(events.decode_events(messages))
    return run.each_batch(decoded, merge_sales, logs=[quarantine])


def close_day(
    spark: SparkSession, source: str, mart: str, run_date: date | None = None
) -> None:
    """Run the nightly close: overwrite the day before `run_date` with payments from the source table.

    Days must be closed in order. Rerunning for a closed day picks up late-arriving payments.
    """
    yesterday = (run_date or date.today()) - DAY
    table, closed_through = _open_mart(spark, mart)
    if yesterday > closed_through + DAY:
        raise ValueError(f"Close {closed_through + DAY} before {yesterday}")
    months = [yesterday.replace(day=1)]
    other_days = table.read(months).filter(F.col("sale_date") != yesterday)
    closed_day = plans.aggregate_daily_sales(
        filter_by_sale_date(read_table(spark, source), yesterday)
    )
    daily_sales = plans.merge_daily_sales(other_days, closed_day)
    closed_through = max(closed_through, yesterday)
    table.replace(
        months,
        _with_mtd_totals(daily_sales, closed_through),
        {_CLOSED_THROUGH: str(closed_through)},
    )
