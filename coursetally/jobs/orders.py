"""Keep the warehouse payments table in sync with the source's change data capture (CDC) feed."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.jobs.marts import BY_MONTH, open_mart
from coursetally.operators.evaluation import cached, materialize, temporary_scratch
from coursetally.operators.joins import null_safe_join
from coursetally.plans.sales.mart import build_sales_mart
from coursetally.plans.staging.changes import (
    get_affected_rows,
    apply_changes,
    get_latest_changes,
    changes_to_orders,
)
from coursetally.plans.staging.sales import filter_completed
from coursetally.schemas import ORDERS_SCHEMA
from coursetally.sources.periods import (
    Grain,
    Partitioning,
    PeriodTable,
    parse_periods,
    serialise_periods,
)
from coursetally.sources.warehouse import create_table, read_table

_STALE_MONTHS_KEY = "stale_mart_months"


def open_orders(
    spark: SparkSession, table_name: str, grain: Grain = "month"
) -> PeriodTable:
    """Return a writable handle to the payments table, which is partitioned by sale date."""
    return PeriodTable(
        spark, table_name, Partitioning("sale_date", grain), create_as=ORDERS_SCHEMA
    )


def store_orders(orders: DataFrame, table: str, grain: Grain = "month") -> None:
    """Overwrite the payments table with a full snapshot of the source."""
    open_orders(orders.sparkSession, table, grain).replace_all(
        orders.select(ORDERS_SCHEMA.names)
    )


def merge_order_changes(changes: DataFrame, table: str, grain: Grain = "month") -> None:
    """Apply inserts, updates and deletes to the payments table.

    Only the old and new partitions of changed orders are rewritten. An interrupted run loses no
    rows, and the merge is idempotent.
    """
    orders_table = open_orders(changes.sparkSession, table, grain)
    with cached(get_latest_changes(changes)) as latest_changes:
        periods = orders_table.partitioning.periods_in(
            get_affected_rows(orders_table.read(), latest_changes)
        )
        orders_table.replace(
            periods, apply_changes(orders_table.read(periods), latest_changes)
        )


def _drop_stale_changes(changes: DataFrame, state_table: str) -> DataFrame:
    """Return each order's latest change unless `state_table` has a newer one, and record new change IDs there."""
    spark = changes.sparkSession
    latest_changes = materialize(get_latest_changes(changes))
    create_table(
        spark, state_table, latest_changes.select("order_id", "change_id").schema
    )
    seen_changes = read_table(spark, state_table).join(
        latest_changes, "order_id", "left_semi"
    )
    high_watermarks = seen_changes.groupBy("order_id").agg(
        F.max("change_id").alias("known_id")
    )
    is_stale = F.coalesce(F.col("change_id") < F.col("known_id"), F.lit(False))
    current_changes = materialize(
        latest_changes.join(high_watermarks, "order_id", "left").filter(~is_stale)
    )
    is_new = ~F.col("change_id").eqNullSafe(F.col("known_id"))
    current_changes.filter(is_new).select("order_id", "change_id").write.insertInto(
        state_table
    )
    return current_changes


@temporary_scratch()
def apply_change_feed(
    changes: DataFrame, table: str, mart: str, grain: Grain = "month"
) -> None:
    """Apply one CDC batch to the payments table and its month-to-date mart.

    `<table>_changes` tracks each order's latest change, so batches can be replayed or arrive out of
    order. Only partitions with a net change are rewritten. Months pending a mart refresh are recorded
    in the payments table's metadata, so the next run brings both tables back in sync after an interruption.
    """
    spark = changes.sparkSession
    orders_table = open_orders(spark, table, grain)
    current_changes = _drop_stale_changes(changes, f"{table}_changes")
    old_orders = null_safe_join(
        orders_table.read(),
        current_changes.select("order_id"),
        ["order_id"],
        "left_semi",
    )
    deltas = old_orders.withColumn("gain", F.lit(-1)).union(
        changes_to_orders(current_changes).withColumn("gain", F.lit(1))
    )
    net_changes = materialize(
        deltas.groupBy(ORDERS_SCHEMA.names)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain <> 0")
    )

    periods = orders_table.partitioning.periods_in(net_changes)
    stale_months = parse_periods(
        json.loads(orders_table.marks.get(_STALE_MONTHS_KEY, "[]"))
    )
    stale_months |= BY_MONTH.periods_in(filter_completed(net_changes))
    merged_df = orders_table.partitioning.within(
        apply_changes(orders_table.read(periods), current_changes), periods
    )
    orders_table.replace(
        periods,
        merged_df,
        {_STALE_MONTHS_KEY: json.dumps(serialise_periods(stale_months))},
    )

    source_periods = [
        period
        for period in orders_table.stored_periods()
        if (period and period.replace(day=1)) in stale_months
    ]
    open_mart(spark, mart).replace(
        stale_months, build_sales_mart(orders_table.read(source_periods))
    )
    orders_table.mark({_STALE_MONTHS_KEY: "[]"})
