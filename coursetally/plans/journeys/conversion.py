"""Conversion and attribution, linking visits to sales through the catalog's course pages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import or_zero, safe_divide, sum_or_zero
from coursetally.functions.times import HOUR, WEEK, day_of, month_start
from coursetally.operators.joins import null_safe_join
from coursetally.operators.lookback import asof_join, join_recent_events
from coursetally.plans.sales.mart import aggregate_daily_sales
from coursetally.plans.staging.sales import filter_completed
from coursetally.plans.staging.visits import with_viewed_course

PURCHASE_KEY = ["order_id", "user_id", "course_id", "created_at"]


def compute_view_conversion(
    visits: DataFrame, orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute views, viewers, sales and sales per view for each catalog course and day with activity."""
    daily_page_views = (
        visits.filter(all_not_null("visit_time"))
        .groupBy("viewed_page", day_of("visit_time").alias("activity_date"))
        .agg(
            F.count("*").alias("n_views"), F.count_distinct("user_id").alias("viewers")
        )
    )
    daily_sales = aggregate_daily_sales(orders, "course_id", "sale_date")
    catalog_sales = null_safe_join(
        daily_sales, catalog.select("course_id"), ["course_id"], "left_semi"
    )
    return (
        with_viewed_course(daily_page_views, catalog)
        .unionByName(
            catalog_sales.withColumnRenamed("sale_date", "activity_date"),
            allowMissingColumns=True,
        )
        .groupBy("course_id", "activity_date")
        .agg(
            or_zero(F.sum("n_views")).alias("n_views"),
            or_zero(F.sum("viewers")).alias("viewers"),
            or_zero(F.sum("daily_sales_count")).alias("sales_count"),
            sum_or_zero("daily_revenue").alias("revenue"),
        )
        .withColumn("sales_per_view", safe_divide("sales_count", "n_views"))
    )


def compute_hourly_conversion(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate visits and sales by hour of day to compare browsing and purchasing patterns.

    Visits without a timestamp are grouped under a null hour. So are sales whose `created_at` does
    not fall on their `sale_date`, since the actual hour of sale is unknown.
    """
    visit_hours = visits.select(
        F.hour("visit_time").alias("hour_of_day"), F.lit(True).alias("is_visit")
    )
    sale_hour = F.when(day_of("created_at") == F.col("sale_date"), F.hour("created_at"))
    sales = filter_completed(orders).select(
        sale_hour.alias("hour_of_day"), "order_id", "price"
    )
    return (
        visit_hours.unionByName(sales, allowMissingColumns=True)
        .groupBy("hour_of_day")
        .agg(
            F.count("is_visit").alias("total_visits"),
            F.count("order_id").alias("sales_count"),
            sum_or_zero("price").alias("revenue"),
        )
        .withColumn("sales_per_visit", safe_divide("sales_count", "total_visits"))
    )


def compute_first_purchase_delays(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Count first-time buyers by monthly visitor cohort and days from first visit to first purchase.

    `converted_share` is the cohort's cumulative conversion rate. Users who purchased before the day
    of their first visit are not new visitors and are excluded.
    """
    visit_days = visits.filter(all_not_null("user_id", "visit_time")).select(
        "user_id", day_of("visit_time").alias("seen")
    )
    sale_days = filter_completed(orders, "user_id", "sale_date").select(
        "user_id", "sale_date"
    )
    delay = F.col("days_to_purchase")
    cohort_window = Window.partitionBy("cohort_month")
    cohort_size = F.sum("count").over(cohort_window)
    cumulative_buyers = F.sum("count").over(
        cohort_window.orderBy(delay.asc_nulls_last())
    )
    return (
        visit_days.unionByName(sale_days, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            month_start(F.min("seen")).alias("cohort_month"),
            F.datediff(F.min("sale_date"), F.min("seen")).alias("days_to_purchase"),
        )
        .filter(all_not_null("cohort_month") & (or_zero(delay) >= 0))
        .groupBy("cohort_month", delay)
        .count()
        .withColumns(
            {
                "cohort_size": cohort_size,
                "converted_share": safe_divide(cumulative_buyers, cohort_size),
            }
        )
        .filter(delay.isNotNull())
        .withColumnRenamed("count", "first_buyers")
    )


def attribute_sales_to_last_view(
    orders: DataFrame, visits: DataFrame, catalog: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Return every sale with the time and device of the buyer's last view of the course within `lookback`."""
    pages = catalog.select("course_id", F.col("detail_page").alias("viewed_page"))
    sales = filter_completed(orders).select(
        "order_id", "user_id", "course_id", "price", "created_at"
    )
    return asof_join(
        null_safe_join(sales, pages, ["course_id"], "left"),
        visits.select("user_id", "viewed_page", "visit_time", "device"),
        on=["user_id", "viewed_page"],
        row_time="created_at",
        event_time="visit_time",
        reach=lookback,
    ).drop("viewed_page")


def get_course_views(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the user, course and timestamp of each signed-in view of a catalog course."""
    views = visits.filter(all_not_null("user_id", "visit_time"))
    return with_viewed_course(views, catalog).select(
        "user_id", "course_id", "visit_time"
    )


def get_purchases(orders: DataFrame) -> DataFrame:
    """Return the order id, user, course and timestamp of each completed purchase."""
    return filter_completed(orders, *PURCHASE_KEY).select(PURCHASE_KEY)


def find_purchases_after_view(
    purchases: DataFrame, views: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Find distinct purchases made within `lookback` after the buyer viewed the course.

    Takes the outputs of `get_purchases` and `get_course_views`.
    """
    matched = join_recent_events(
        purchases, views, ["user_id", "course_id"], "created_at", "visit_time", lookback
    )
    return matched.distinct().toDF(*PURCHASE_KEY, "n_views", "first_view", "last_view")
