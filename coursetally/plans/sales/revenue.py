"""Revenue metrics: discounts, target attainment, cancellations, cohorts and dashboard rollups."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import safe_divide, total, sum_or_zero
from coursetally.functions.times import month_index, month_start
from coursetally.operators.dedup import first_per_key
from coursetally.operators.joins import null_safe_join
from coursetally.plans.sales.mart import MART_KEY, compute_month_to_date
from coursetally.plans.staging.sales import filter_completed, with_year_and_month
from coursetally.schemas import AMOUNT_TYPE, CANCELLED, COMPLETED, PRICE_TYPE, REFUNDED

# Fallback for courses with no list price in the catalog.
DEFAULT_LIST_PRICE = Decimal(90000)

ROLLUP_COLUMNS = ["sale_year", "sale_month", "sale_date", "course_id"]
ROLLUP_GRAINS = {
    "total": [],
    "year": ["sale_year"],
    "month": ["sale_year", "sale_month"],
    "day": ["sale_year", "sale_month", "sale_date"],
    "course": ["course_id"],
    "course_year": ["course_id", "sale_year"],
    "course_month": ["course_id", "sale_year", "sale_month"],
}


def compute_list_price_revenue(
    daily: DataFrame, catalog: DataFrame, default_price: Decimal = DEFAULT_LIST_PRICE
) -> DataFrame:
    """Compute daily revenue at list price and the `discount` (list minus actual revenue)."""
    priced_sales = null_safe_join(
        daily, catalog.select("course_id", "list_price"), ["course_id"], "left"
    )
    unit_price = F.coalesce("list_price", F.lit(default_price)).cast(PRICE_TYPE)
    list_revenue = (unit_price * F.col("daily_sales_count")).cast(AMOUNT_TYPE)
    return priced_sales.select(
        *MART_KEY,
        "daily_sales_count",
        unit_price.alias("unit_price"),
        list_revenue.alias("list_revenue"),
        "daily_revenue",
        (list_revenue - F.col("daily_revenue")).cast(AMOUNT_TYPE).alias("discount"),
    )


def compute_target_attainment(daily: DataFrame, targets: DataFrame) -> DataFrame:
    """For each monthly target, compute revenue, attainment and the first date it was met."""
    mtd_sales = compute_month_to_date(daily).withColumnsRenamed(
        {"sale_year": "target_year", "sale_month": "target_month"}
    )
    join_keys = ["course_id", "target_year", "target_month"]
    positive_target = F.when(F.col("target_revenue") > 0, F.col("target_revenue"))
    month_revenue = sum_or_zero("daily_revenue")
    return (
        targets.join(mtd_sales, join_keys, "left")
        .groupBy(*join_keys, "target_revenue")
        .agg(
            month_revenue.alias("month_revenue"),
            safe_divide(month_revenue, positive_target).alias("attainment"),
            F.min(
                F.when(
                    F.col("mtd_cumulative_revenue") >= positive_target,
                    F.col("sale_date"),
                )
            ).alias("reached_on"),
        )
    )


def compute_cancellation_rates(orders: DataFrame) -> DataFrame:
    """Compute cancellation metrics per course and month, including payments the marts exclude."""
    status = F.col("payment_status")
    is_cancelled = status == CANCELLED
    n_completed = F.count_if(status == COMPLETED)
    n_cancelled = F.count_if(is_cancelled)
    return orders.groupBy(
        "course_id", month_start("sale_date").alias("month_start")
    ).agg(
        n_completed.alias("completed_rows"),
        n_cancelled.alias("cancelled_rows"),
        (F.count("*") - n_completed - n_cancelled).alias("other_rows"),
        sum_or_zero(F.when(is_cancelled, F.col("price"))).alias("cancelled_amount"),
        safe_divide(n_cancelled, n_completed + n_cancelled).alias("cancel_rate"),
    )


def get_latest_payments(orders: DataFrame) -> DataFrame:
    """Return the latest completed, cancelled or refunded payment for each order.

    Order ids get reused, so the deduplication key is order id, buyer and course. Rows with a null
    order id are not deduplicated. Cancellations and refunds take precedence when `created_at` is
    tied, and a null `created_at` is treated as the earliest.
    """
    settled = orders.filter(
        F.col("payment_status").isin(COMPLETED, CANCELLED, REFUNDED)
    )
    tiebreakers = (F.asc_nulls_last(name) for name in ("sale_date", "price"))
    latest_first = [
        F.desc_nulls_last("created_at"),
        F.col("payment_status") == COMPLETED,
        *tiebreakers,
    ]
    latest = first_per_key(
        settled.filter(all_not_null("order_id")),
        ["order_id", "user_id", "course_id"],
        latest_first,
    )
    return latest.union(settled.filter(~all_not_null("order_id")))


def compute_net_revenue(orders: DataFrame) -> DataFrame:
    """Compute gross and net sales count and revenue per course and month.

    Gross figures match the marts, which count every completed row. Net figures exclude duplicates
    and orders that were later cancelled or refunded.
    """
    orders_by_basis = {"gross": orders, "net": get_latest_payments(orders)}
    gross, net = (
        filter_completed(df).withColumn("side", F.lit(basis))
        for basis, df in orders_by_basis.items()
    )
    measures = []
    for basis in orders_by_basis:
        matches_basis = F.col("side") == basis
        measures += [
            F.count(F.when(matches_basis, F.col("order_id"))).alias(
                f"{basis}_sales_count"
            ),
            sum_or_zero(F.when(matches_basis, F.col("price"))).alias(
                f"{basis}_revenue"
            ),
        ]
    return (
        gross.union(net)
        .groupBy("course_id", month_start("sale_date").alias("month_start"))
        .agg(*measures)
    )


def build_revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate sales, revenue and exact distinct buyers at all `ROLLUP_GRAINS` in one pass."""

    def compute_grouping_id(group_columns: list[str]) -> int:
        return int(
            "".join("0" if name in group_columns else "1" for name in ROLLUP_COLUMNS), 2
        )

    grain_labels = (
        F.when(F.grouping_id() == compute_grouping_id(columns), grain)
        for grain, columns in ROLLUP_GRAINS.items()
    )
    measures = {
        "sales_count": F.count("order_id"),
        "revenue": total("price"),
        "buyers": F.count_distinct("user_id"),
    }
    return (
        with_year_and_month(filter_completed(orders, "sale_date"))
        .groupingSets(list(ROLLUP_GRAINS.values()), *ROLLUP_COLUMNS)
        .agg(
            F.coalesce(*grain_labels).alias("grain"),
            *(m.alias(name) for name, m in measures.items()),
        )
        .select("grain", *ROLLUP_COLUMNS, *measures)
    )


def build_buyer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute buyer retention and cumulative revenue per member by monthly first-purchase cohort."""
    buyer_months = (
        filter_completed(orders, "user_id", "sale_date")
        .groupBy("user_id", month_start("sale_date").alias("month"))
        .agg(sum_or_zero("price").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("buyers").over(cohort_window)
    return (
        buyer_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("buyers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            "buyers",
            cohort_size.alias("cohort_size"),
            "revenue",
            safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
                "revenue_per_member"
            ),
        )
    )
