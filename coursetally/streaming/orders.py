"""Streaming jobs that maintain the current state of each order and the derived course ranking.

Spark's state store holds the latest version of every order, including deleted and cancelled ones, so
a late-arriving older version can neither overwrite nor restore an order. Each micro-batch emits
the current version of the orders it affects, and only those are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import sum_or_zero
from coursetally.plans.sales.popularity import rank_by_popularity
from coursetally.plans.staging.changes import is_delete
from coursetally.plans.staging.events import (
    PUBLISHED_FIELDS,
    decode_events,
    filter_valid_events,
)
from coursetally.plans.staging.sales import SALE_FIELDS
from coursetally.schemas import COMPLETED
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Grain, Partitioning
from coursetally.sources.topics import message_position
from coursetally.sources.versions import VersionedTable
from coursetally.sources.warehouse import replace_table
from coursetally.streaming.runner import Batch, StreamRun, state_on_disk

ORDER_STATE_COLUMNS = [*SALE_FIELDS, "change_id", "changed_at"]

_SALE_COLUMNS = ["order_id", "course_id", "price", "sale_date"]
_COURSE_TOTAL_COLUMNS = ["course_id", "total_revenue", "total_sales_count"]


def _get_latest_versions(
    versions: DataFrame, sequence_col: str, is_active: Column
) -> DataFrame:
    """Return each order's latest version by `sequence_col`, with `is_active` stored as `is_kept`.

    `dates_held` lists the sale dates under which any version of the order may have been stored.
    """
    flagged = versions.filter(all_not_null("order_id")).withColumn("is_kept", is_active)
    version = F.struct(*(name for name in flagged.columns if name != "order_id"))
    return (
        flagged.groupBy("order_id")
        .agg(
            F.max_by(version, sequence_col).alias("version"),
            F.collect_set(F.when(F.col("is_kept"), F.struct("sale_date"))).alias(
                "dates_held"
            ),
        )
        .select("order_id", "version.*", "dates_held")
    )


def _ensure_order_table(
    name: str, template_df: DataFrame, grain: Grain
) -> VersionedTable:
    table = VersionedTable(
        name, Partitioning("sale_date", grain), ["order_id", "sale_date"]
    )
    table.create(template_df.sparkSession, template_df.schema)
    return table


def _merge_order_versions(
    batch: Batch, table: VersionedTable, columns: list[str]
) -> None:
    """Upsert the batch's active orders and delete rows for inactive orders or outdated sale dates."""
    stale_dates = F.filter(
        "dates_held",
        lambda stored_date: ~F.col("is_kept") | (stored_date != F.struct("sale_date")),
    )
    delete_keys = batch.rows.select("order_id", F.inline(stale_dates))
    table.write(
        batch.rows.filter("is_kept").select(columns),
        batch.label,
        batch.number,
        delete_keys,
    )


def maintain_order_state(
    changes: DataFrame, table: str, run: StreamRun, grain: Grain = "day"
) -> StreamingQuery:
    """Maintain one row per non-deleted order from a CDC feed with duplicate or out-of-order changes."""
    latest = _get_latest_versions(changes, "change_id", ~is_delete())
    orders = _ensure_order_table(table, latest.select(ORDER_STATE_COLUMNS), grain)

    def merge_batch(batch: Batch) -> None:
        _merge_order_versions(batch, orders, ORDER_STATE_COLUMNS)

    with state_on_disk(changes.sparkSession):
        return run.each_batch(latest, merge_batch, logs=[orders.log])


def _aggregate_by_course(changes: DataFrame) -> DataFrame:
    sums = sum_or_zero("total_revenue"), F.sum("total_sales_count")
    return changes.groupBy("course_id").agg(*sums).toDF(*_COURSE_TOTAL_COLUMNS)


def maintain_leaderboard(
    messages: DataFrame, ranking: str, run: StreamRun, grain: Grain = "day"
) -> StreamingQuery:
    """Maintain a course ranking, deduplicating redelivered events and retracting cancelled sales.

    Active sales are stored in `<ranking>_sales`. Each micro-batch looks up its orders' previous
    contributions and applies the deltas to the per-course totals in `<ranking>_totals`.
    """
    position = message_position(messages).alias("position")
    versions = filter_valid_events(decode_events(messages)).select(
        *PUBLISHED_FIELDS, position
    )
    latest = _get_latest_versions(
        versions, "position", F.col("payment_status").eqNullSafe(COMPLETED)
    )
    sales = _ensure_order_table(f"{ranking}_sales", latest.select(_SALE_COLUMNS), grain)
    totals = BatchPartitionedTable(f"{ranking}_totals", condense=_aggregate_by_course)

    def update_ranking(batch: Batch) -> None:
        lookup_keys = batch.rows.select("order_id", F.inline("dates_held"))
        previous = sales.find(
            lookup_keys, sales.partitioning.periods_in(lookup_keys), without=batch.label
        )
        added = batch.rows.filter("is_kept").select("course_id", "price", F.lit(1))
        deltas = added.union(
            previous.select("course_id", -F.col("price"), F.lit(-1))
        ).toDF(*_COURSE_TOTAL_COLUMNS)
        totals.store(_aggregate_by_course(deltas), batch.label)
        _merge_order_versions(batch, sales, _SALE_COLUMNS)
        courses_with_sales = _aggregate_by_course(totals.read(batch.spark)).filter(
            F.col("total_sales_count") > 0
        )
        replace_table(rank_by_popularity(courses_with_sales), ranking)

    with state_on_disk(messages.sparkSession):
        return run.each_batch(latest, update_ranking, logs=[sales.log, totals])
