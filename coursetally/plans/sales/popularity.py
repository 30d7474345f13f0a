"""Course popularity rankings. The catalog is unbounded, so rankings avoid single-partition sorts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import safe_divide, total, sum_or_zero
from coursetally.functions.times import day_or_today, month_start
from coursetally.operators.evaluation import truncate_lineage
from coursetally.operators.joins import null_safe_join
from coursetally.operators.ordering import (
    with_global_row_number,
    with_rank,
    with_running_total,
)
from coursetally.plans.sales.mart import aggregate_daily_sales, filter_date_range
from coursetally.plans.staging.sales import filter_completed


def aggregate_course_totals(orders: DataFrame) -> DataFrame:
    """Aggregate all-time revenue and sales count per course."""
    return (
        filter_completed(orders)
        .groupBy("course_id")
        .agg(
            total("price").alias("total_revenue"),
            F.count("order_id").alias("total_sales_count"),
        )
    )


def summarise_courses(daily: DataFrame) -> DataFrame:
    """Aggregate daily sales into course totals and the mean of non-null daily revenue."""
    return daily.groupBy("course_id").agg(
        total("daily_revenue").alias("total_revenue"),
        F.sum("daily_sales_count").alias("total_sales_count"),
        safe_divide(F.sum("daily_revenue"), F.count("daily_revenue")).alias(
            "avg_daily_revenue"
        ),
    )


def course_months(daily: DataFrame) -> DataFrame:
    """Pre-aggregate daily sales per course and month for `summarise_course_months`."""
    return daily.groupBy(
        month_start("sale_date").alias("month_start"), "course_id"
    ).agg(
        total("daily_revenue").alias("revenue"),
        F.sum("daily_sales_count").alias("sales_count"),
        F.count("daily_revenue").alias("revenue_days"),
    )


def summarise_course_months(monthly: DataFrame) -> DataFrame:
    """Compute the same result as `summarise_courses` from the output of `course_months`."""
    return monthly.groupBy("course_id").agg(
        total("revenue").alias("total_revenue"),
        F.sum("sales_count").alias("total_sales_count"),
        safe_divide(F.sum("revenue"), F.sum("revenue_days")).alias("avg_daily_revenue"),
    )


def _popularity_order() -> list[Column]:
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("course_id")]


def rank_by_popularity(totals: DataFrame) -> DataFrame:
    """Order courses by revenue, highest first, and add their `position`."""
    return with_global_row_number(totals, _popularity_order())


def build_popularity_mart(daily: DataFrame) -> DataFrame:
    return rank_by_popularity(summarise_courses(daily))


def build_month_popularity_mart(
    orders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the month-to-date popularity mart through `as_of`, which defaults to today."""
    mtd_orders = filter_date_range(orders, month_start(day_or_today(as_of)), as_of)
    return build_popularity_mart(aggregate_daily_sales(mtd_orders))


def get_top_and_bottom_courses(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` and bottom `k` courses by revenue."""

    def select_first_k(kind: str, sort_order: list[Column]) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
        first_k = (
            totals.filter(all_not_null("total_revenue")).orderBy(*sort_order).limit(k)
        )
        return first_k.select(F.lit(kind).alias("kind"), position, *totals.columns)

    ascending_order = [F.asc("total_revenue"), F.asc_nulls_last("course_id")]
    return select_first_k("top", _popularity_order()).union(
        select_first_k("bottom", ascending_order)
    )


def compute_revenue_shares(totals: DataFrame) -> DataFrame:
    """Compute each course's revenue share and cumulative share (highest first, including ties)."""
    revenues = truncate_lineage(totals.select("course_id", "total_revenue"))
    revenue_groups = (
        revenues.filter(all_not_null("total_revenue"))
        .groupBy("total_revenue")
        .agg(total("total_revenue").alias("tied"))
    )
    running_totals = with_running_total(
        revenue_groups, "tied", [F.desc("total_revenue")], "reached"
    )
    grand_total = revenues.agg(F.sum("total_revenue")).scalar()
    return null_safe_join(revenues, running_totals, ["total_revenue"], "left").select(
        *revenues.columns,
        safe_divide("total_revenue", grand_total).alias("revenue_share"),
        safe_divide("reached", grand_total).alias("cumulative_share"),
    )


def rank_courses_by_month(orders: DataFrame) -> DataFrame:
    """Rank courses by revenue within each month and add the month-on-month rank change."""
    monthly = (
        filter_completed(orders, "course_id", "sale_date")
        .groupBy(month_start("sale_date").alias("month_start"), "course_id")
        .agg(sum_or_zero("price").alias("revenue"))
    )
    course_window = Window.partitionBy("course_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(course_window) == F.add_months(
        "month_start", -1
    )
    return (
        with_rank(monthly, "revenue", "revenue_rank", within=["month_start"])
        .withColumn(
            "previous_rank",
            F.when(is_consecutive, F.lag("revenue_rank").over(course_window)),
        )
        .withColumn("rank_gain", F.col("previous_rank") - F.col("revenue_rank"))
    )
