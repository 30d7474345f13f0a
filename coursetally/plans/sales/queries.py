"""Sales queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coursetally.operators.ordering import with_global_row_number
from coursetally.plans.sales import mart, popularity, revenue, series
from coursetally.report_dates import REPORT_DATE, REPORT_START
from coursetally.sources.datasets import load


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "course_orders")


def daily_course_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue per day and course."""
    return mart.with_calendar_columns(
        mart.aggregate_daily_sales(_load_orders(spark, data_dir))
    )


def month_to_date_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's daily and month-to-date revenue and sales count, without storing them."""
    return mart.build_sales_mart(_load_orders(spark, data_dir))


def month_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with month-to-date revenue."""
    return month_to_date_mart(spark, data_dir).drop("mtd_cumulative_sales_count")


def month_to_date_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with the month-to-date sales count."""
    return month_to_date_mart(spark, data_dir).drop("mtd_cumulative_revenue")


def revenue_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales mart columns used by trend charts."""
    return month_to_date_mart(spark, data_dir).select(mart.TREND_COLUMNS)


def mart_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Return the sales mart rows from the start date through the as-of date."""
    return mart.filter_date_range(month_to_date_mart(spark, data_dir), start, as_of)


def ordered_course_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, ordered and numbered by course and date."""
    return with_global_row_number(
        mart.aggregate_daily_sales(_load_orders(spark, data_dir)), mart.series_order()
    )


def year_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue and sales count per course."""
    return mart.with_year_to_date(
        mart.aggregate_daily_sales(_load_orders(spark, data_dir), "sale_date")
    )


def lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue and sales count per course since its first sale."""
    return mart.with_lifetime_totals(
        mart.aggregate_daily_sales(_load_orders(spark, data_dir), "sale_date")
    )


def ytd_and_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date and lifetime running totals, which share one shuffle."""
    return mart.with_year_to_date(lifetime_totals(spark, data_dir)).select(
        *mart.MART_KEY,
        "daily_revenue",
        "daily_sales_count",
        "ytd_cumulative_revenue",
        "ytd_cumulative_sales_count",
        "cumulative_revenue",
        "cumulative_sales_count",
    )


def course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's total revenue, sales count and mean revenue per day with sales."""
    return popularity.summarise_courses(
        mart.aggregate_daily_sales(_load_orders(spark, data_dir))
    )


def course_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course summary, ranked by revenue."""
    return popularity.build_popularity_mart(
        mart.aggregate_daily_sales(_load_orders(spark, data_dir))
    )


def current_month_popularity(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Rank courses by month-to-date revenue."""
    return popularity.build_month_popularity_mart(_load_orders(spark, data_dir), as_of)


def top_bottom_courses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` and bottom `k` courses by revenue."""
    return popularity.get_top_and_bottom_courses(
        popularity.aggregate_course_totals(_load_orders(spark, data_dir)), k
    )


def course_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's revenue share and the cumulative share by descending revenue."""
    return popularity.compute_revenue_shares(
        popularity.aggregate_course_totals(_load_orders(spark, data_dir))
    )


def monthly_course_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's monthly revenue rank and month-on-month rank change."""
    return popularity.rank_courses_by_month(_load_orders(spark, data_dir))


def dense_daily_sales(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Return one row per course and calendar day, zero-filling days without sales."""
    daily = series.aggregate_valid_daily_sales(_load_orders(spark, data_dir))
    return series.densify_daily_sales(
        daily, load(spark, data_dir, "course_catalog"), start, end
    )


def course_sales_gaps(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Find gaps of a week or more in which a catalog course had no sales."""
    catalog = load(spark, data_dir, "course_catalog")
    return series.find_sales_gaps(_load_orders(spark, data_dir), catalog, start, end)


def course_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day sales and revenue for each day with sales."""
    return series.compute_sales_velocity(
        series.aggregate_valid_daily_sales(_load_orders(spark, data_dir))
    )


def mtd_vs_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date revenue with the same period a month and a year earlier."""
    return series.compare_month_on_month(
        series.aggregate_valid_daily_sales(_load_orders(spark, data_dir))
    )


def list_price_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue at list price with actual revenue."""
    daily = mart.aggregate_daily_sales(_load_orders(spark, data_dir))
    return revenue.compute_list_price_revenue(
        daily, load(spark, data_dir, "course_catalog")
    )


def mtd_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each course reached its monthly revenue target."""
    daily = series.aggregate_valid_daily_sales(_load_orders(spark, data_dir))
    return revenue.compute_target_attainment(
        daily, load(spark, data_dir, "revenue_targets")
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment status counts and the cancellation rate per course and month."""
    return revenue.compute_cancellation_rates(_load_orders(spark, data_dir))


def net_course_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per course, gross and net of duplicates, cancellations and refunds."""
    return revenue.compute_net_revenue(_load_orders(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals by day, month, year and course."""
    return revenue.build_revenue_rollup(_load_orders(spark, data_dir))


def buyer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer retention and revenue by monthly first-purchase cohort."""
    return revenue.build_buyer_cohorts(_load_orders(spark, data_dir))
