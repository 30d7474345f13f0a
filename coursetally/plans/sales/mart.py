"""Daily sales per course and their running totals.

Payments are aggregated to one row per day and course before any window function runs. Each window
partition then holds at most one row per calendar day, so best-selling courses do not cause skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursetally.functions.columns import ColumnOrName
from coursetally.functions.money import total
from coursetally.functions.times import day_or_today
from coursetally.operators.ordering import with_global_row_number
from coursetally.plans.staging.sales import filter_completed
from coursetally.schemas import AMOUNT_TYPE

MART_KEY = ["sale_date", "course_id"]
DAILY_MEASURES = ["daily_sales_count", "daily_revenue"]
MART_MEASURES = [
    *DAILY_MEASURES,
    "mtd_cumulative_revenue",
    "mtd_cumulative_sales_count",
]
TREND_COLUMNS = [*MART_KEY, "daily_revenue", "mtd_cumulative_revenue"]


def aggregate_daily_sales(orders: DataFrame, *required_cols: str) -> DataFrame:
    """Return the completed order count and revenue per day and course.

    Rows are not deduplicated. A null date or course forms its own group unless it is in `required_cols`.
    """
    return (
        filter_completed(orders, *required_cols)
        .groupBy(*MART_KEY)
        .agg(
            F.count("order_id").alias("daily_sales_count"),
            total("price").alias("daily_revenue"),
        )
    )


def merge_daily_sales(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two daily sales aggregates by summing their measures per day and course."""
    columns = [*MART_KEY, *DAILY_MEASURES]
    combined = left.select(columns).union(right.select(columns))
    return combined.groupBy(*MART_KEY).agg(
        *(F.sum(name).alias(name) for name in DAILY_MEASURES)
    )


def course_window(*partition_cols: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by course and `partition_cols`, ordered by sale date."""
    return Window.partitionBy("course_id", *partition_cols).orderBy("sale_date")


def running_totals(prefix: str, window: WindowSpec) -> dict[str, Column]:
    """Return cumulative revenue and sales count expressions over `window`."""
    return {
        f"{prefix}cumulative_revenue": F.sum("daily_revenue")
        .over(window)
        .cast(AMOUNT_TYPE),
        f"{prefix}cumulative_sales_count": F.sum("daily_sales_count").over(window),
    }


def with_calendar_columns(daily_sales: DataFrame) -> DataFrame:
    """Move `sale_date` to the front and add `sale_year` and `sale_month` after it."""
    return daily_sales.select(
        "sale_date",
        F.year("sale_date").alias("sale_year"),
        F.month("sale_date").alias("sale_month"),
        *(name for name in daily_sales.columns if name != "sale_date"),
    )


def compute_month_to_date(daily_sales: DataFrame) -> DataFrame:
    """Build the eight-column mart from daily sales; running totals reset each calendar month."""
    with_calendar = with_calendar_columns(
        daily_sales.select(*MART_KEY, *DAILY_MEASURES)
    )
    return with_calendar.withColumns(
        running_totals("mtd_", course_window("sale_year", "sale_month"))
    )


def build_sales_mart(orders: DataFrame) -> DataFrame:
    """Compute each course's daily and month-to-date revenue and sales count from typed payments."""
    return compute_month_to_date(aggregate_daily_sales(orders))


def with_year_to_date(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.withColumns(
        running_totals("ytd_", course_window(F.year("sale_date")))
    )


def with_lifetime_totals(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.withColumns(running_totals("", course_window()))


def filter_date_range(
    df: DataFrame, start: date | Column, as_of: date | None = None
) -> DataFrame:
    """Keep rows with `sale_date` between `start` and `as_of` (default today), inclusive."""
    return df.filter(F.col("sale_date").between(start, day_or_today(as_of)))


def series_order() -> list[Column]:
    """Return sort expressions for course, then date, with nulls last."""
    return [F.asc_nulls_last("course_id"), F.asc_nulls_last("sale_date")]


def compute_sorted_month_to_date(daily_sales: DataFrame) -> DataFrame:
    """Return `compute_month_to_date` in `series_order`. The window and sort share one shuffle by course."""
    by_course = daily_sales.repartitionByRange(F.asc_nulls_last("course_id"))
    return compute_month_to_date(by_course).sortWithinPartitions(series_order())


def get_sales_trend(
    mart: DataFrame, start: date, as_of: date | None = None
) -> DataFrame:
    """Return each course's revenue time series in a date range, with rows numbered by course and date.

    The filter runs after the totals are computed, so a mid-month `start` keeps that month's earlier
    sales in the running total.
    """
    return with_global_row_number(
        filter_date_range(mart, start, as_of).select(TREND_COLUMNS), series_order()
    )
