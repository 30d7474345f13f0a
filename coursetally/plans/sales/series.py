"""Sales time series per course: densification, gap detection and period-over-period comparisons."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.money import or_zero, safe_divide
from coursetally.functions.times import DAY, month_index
from coursetally.plans.sales import mart
from coursetally.plans.staging.sales import filter_completed
from coursetally.schemas import AMOUNT_TYPE


def aggregate_valid_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate daily sales with a non-null course and date, treating null prices as 0."""
    daily = mart.aggregate_daily_sales(orders, "course_id", "sale_date")
    return daily.withColumn("daily_revenue", or_zero("daily_revenue"))


def densify_daily_sales(
    daily: DataFrame, courses: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row per course and calendar day, with running totals over the whole range.

    Covers the given `courses` and any course with sales in the range. Totals are computed on the
    sparse rows and then forward-filled over the days without sales by exploding each row, so the
    much larger dense result is never shuffled.
    """
    if end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}")
    sales_in_range = mart.filter_date_range(daily, start, end)
    zero_start_row = F.struct(
        F.lit(start).alias("sale_date"),
        *(F.lit(0).alias(name) for name in mart.DAILY_MEASURES),
    )
    sales_row = F.struct("sale_date", *mart.DAILY_MEASURES)
    sparse = mart.merge_daily_sales(
        sales_in_range.select(
            "course_id", F.inline(F.array(sales_row, zero_start_row))
        ),
        courses.select("course_id", F.inline(F.array(zero_start_row))),
    )
    next_sale_date = F.coalesce(
        F.lead("sale_date").over(mart.course_window()), F.lit(end + DAY)
    )
    is_gap_day = F.col("days_on") > 0
    dense = (
        mart.with_lifetime_totals(sparse)
        .withColumn("days", F.datediff(next_sale_date, "sale_date"))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .withColumn("sale_date", F.date_add("sale_date", "days_on"))
        .withColumns(
            {
                name: F.when(is_gap_day, 0).otherwise(F.col(name))
                for name in mart.DAILY_MEASURES
            }
        )
    )
    return mart.with_calendar_columns(dense.drop("days", "days_on"))


def find_sales_gaps(
    orders: DataFrame, catalog: DataFrame, start: date, end: date, min_days: int = 7
) -> DataFrame:
    """Find each catalog course's maximal sales gaps of at least `min_days` within the date range."""
    sales_in_range = mart.filter_date_range(
        filter_completed(orders, "course_id"), start, end
    )
    # A sentinel row on the day before the range starts the first gap and identifies catalog courses.
    sentinel_date = F.lit(start - DAY)
    boundaries = (
        sales_in_range.select("course_id", "sale_date")
        .distinct()
        .union(catalog.select("course_id", sentinel_date))
    )
    course_window = mart.course_window()
    next_sale_date = F.coalesce(
        F.lead("sale_date").over(course_window), F.lit(end + DAY)
    )
    gaps = boundaries.select(
        "course_id",
        F.date_add("sale_date", 1).alias("gap_start"),
        F.date_sub(next_sale_date, 1).alias("gap_end"),
        (F.min("sale_date").over(course_window) == sentinel_date).alias("listed"),
    )
    return (
        gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("listed") & (F.col("gap_days") >= min_days))
        .withColumn("ongoing", F.col("gap_end") == end)
        .drop("listed")
    )


def compute_sales_velocity(daily: DataFrame) -> DataFrame:
    """Compute sales and revenue over the trailing 7 and 28 calendar days.

    A `momentum` above 1 means sales are accelerating.
    """
    course_window = Window.partitionBy("course_id").orderBy("day_no")
    trailing_measures = []
    for days in (7, 28):
        frame = course_window.rangeBetween(1 - days, 0)
        trailing_measures += [
            F.sum("daily_sales_count").over(frame).alias(f"sales_{days}d"),
            F.sum("daily_revenue")
            .over(frame)
            .cast(AMOUNT_TYPE)
            .alias(f"revenue_{days}d"),
        ]
    return (
        daily.withColumn("day_no", F.unix_date("sale_date"))
        .select("course_id", "sale_date", *trailing_measures)
        .withColumn("momentum", safe_divide(4 * F.col("sales_7d"), "sales_28d"))
    )


def _prior_mtd_revenue(months_back: int) -> Column:
    """Return a course's month-to-date revenue as of the same day `months_back` months earlier.

    The `slot` index allots 31 days to every month, so the matching day is at a fixed offset. The
    result is then the difference of two running totals, which avoids a self-join.
    """
    course_window = Window.partitionBy("course_id")
    through_day = course_window.orderBy("slot").rangeBetween(
        Window.unboundedPreceding, -31 * months_back
    )
    before_month = course_window.orderBy("month_no").rangeBetween(
        Window.unboundedPreceding, -months_back - 1
    )
    revenue = F.sum("daily_revenue")
    return (
        or_zero(revenue.over(through_day)) - or_zero(revenue.over(before_month))
    ).cast(AMOUNT_TYPE)


def compare_month_on_month(daily: DataFrame) -> DataFrame:
    """Compare month-to-date revenue with the same period a month and a year earlier."""
    month_no = month_index("sale_date")
    indexed_sales = daily.withColumns(
        {"month_no": month_no, "slot": month_no * 31 + F.day("sale_date")}
    )
    comparison = indexed_sales.select(
        "course_id",
        "sale_date",
        _prior_mtd_revenue(0).alias("mtd_revenue"),
        _prior_mtd_revenue(1).alias("previous_month_mtd"),
        _prior_mtd_revenue(12).alias("previous_year_mtd"),
    )
    previous_mtd = F.col("previous_month_mtd")
    growth = F.when(
        previous_mtd > 0, safe_divide(F.col("mtd_revenue") - previous_mtd, previous_mtd)
    )
    return comparison.withColumn("month_growth", growth)
