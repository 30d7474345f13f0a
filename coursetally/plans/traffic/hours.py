"""Traffic metrics by hour of day and as hourly time series.

Window functions run on hourly aggregates, so partition size is bounded by the number of hours.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import or_zero, safe_divide
from coursetally.functions.times import (
    HOUR,
    WEEK,
    day_of,
    iso_weekday,
    units_between,
    timestamp_ntz_literal,
    in_date_range,
)
from coursetally.plans.staging.visits import with_viewed_course

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def aggregate_hourly_traffic(visits: DataFrame) -> DataFrame:
    """Count visits by hour of day across all dates. Null timestamps are grouped under a null hour."""
    return visits.groupBy(F.hour("visit_time").alias("visit_hour")).agg(
        F.count("*").alias("total_visits")
    )


def aggregate_hourly_audience(visits: DataFrame) -> DataFrame:
    """Count views with a non-null connection ID and exact distinct users by hour of day."""
    return visits.groupBy(F.hour("visit_time").alias("connection_hour")).agg(
        F.count("connection_id").alias("total_views"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def rank_hours(hourly_metrics: DataFrame, metric_col: str, hour_col: str) -> DataFrame:
    """Rank the hours of the day by `metric_col` descending and add the rank as `position`."""
    rank_window = Window.orderBy(F.desc(metric_col), F.asc_nulls_last(hour_col))
    return hourly_metrics.withColumn(
        "position", F.row_number().over(rank_window).cast("bigint")
    )


def compute_device_split(visits: DataFrame) -> DataFrame:
    """Count views by hour of day and device, with each device's share of the hourly total."""
    views = visits.groupBy(F.hour("visit_time").alias("connection_hour"), "device").agg(
        F.count("connection_id").alias("total_views")
    )
    hourly_total = F.sum("total_views").over(Window.partitionBy("connection_hour"))
    return views.withColumn("device_share", safe_divide("total_views", hourly_total))


def _generate_slots(visits: DataFrame, num_slots: int) -> DataFrame:
    return visits.sparkSession.range(0, num_slots, 1, 1).select(
        F.col("id").cast("int").alias("slot")
    )


def _count_visits_per_slot(
    visits: DataFrame, slot: Column, num_slots: int
) -> DataFrame:
    """Count `total_visits` for slots 0 to `num_slots` - 1, zero-filling empty slots."""
    slot_counts = visits.groupBy(slot.alias("slot")).count()
    all_slots = _generate_slots(visits, num_slots).join(slot_counts, "slot", "left")
    return all_slots.select("slot", or_zero("count").alias("total_visits"))


def find_peak_and_trough_hours(visits: DataFrame) -> DataFrame:
    """Find the hours of day with the most and fewest visits, including ties. Empty hours count as 0."""
    hourly_counts = _count_visits_per_slot(visits, F.hour("visit_time"), HOURS_PER_DAY)
    visit_count = F.col("total_visits")
    global_window = Window.partitionBy()
    labels = F.array(
        F.when(visit_count == F.max(visit_count).over(global_window), "peak"),
        F.when(visit_count == F.min(visit_count).over(global_window), "trough"),
    )
    return (
        hourly_counts.withColumn("kinds", labels)
        .select(
            F.explode("kinds").alias("kind"),
            F.col("slot").alias("visit_hour"),
            visit_count,
        )
        .filter(all_not_null("kind"))
    )


def build_weekly_heatmap(visits: DataFrame) -> DataFrame:
    """Compute visits, distinct users and average visits per occurrence for all 168 hours of the week."""
    day = day_of("visit_time")
    slot = (iso_weekday(day) - 1) * HOURS_PER_DAY + F.hour("visit_time")
    slot_metrics = (
        visits.filter(all_not_null("visit_time"))
        .groupBy(slot.alias("slot"))
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("user_id").alias("users"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    global_window = Window.partitionBy()
    first_day = F.min("first_day").over(global_window)
    last_day = F.max("last_day").over(global_window)
    weekday = F.floor(F.col("slot") / HOURS_PER_DAY).cast("int") + 1
    weekday_offset = F.pmod(weekday - iso_weekday(first_day), F.lit(7))
    occurrences = F.floor((F.datediff(last_day, first_day) - weekday_offset) / 7) + 1
    return (
        _generate_slots(visits, HOURS_PER_WEEK)
        .join(slot_metrics, "slot", "left")
        .select(
            weekday.alias("weekday"),
            (F.col("slot") % HOURS_PER_DAY).alias("visit_hour"),
            or_zero("visits").alias("total_visits"),
            or_zero("users").alias("unique_users"),
            safe_divide(or_zero("visits"), occurrences).alias("avg_visits"),
        )
    )


def hour_profile(hour: Column, weight: Column) -> Column:
    """Build an aggregate expression that sums `weight` by hour of day into a 24-element array."""
    return F.array(
        *(F.sum(F.when(hour == h, weight).otherwise(0)) for h in range(HOURS_PER_DAY))
    )


def earliest_hour_with(profile_col: str, value: Column) -> Column:
    return (F.array_position(profile_col, value) - 1).cast("int")


def find_course_peak_hours(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each viewed course's busiest and quietest hour of day, breaking ties by earliest hour."""
    hourly_page_views = (
        visits.filter(all_not_null("visit_time"))
        .groupBy("viewed_page", F.hour("visit_time").alias("hour"))
        .count()
    )
    course_profiles = (
        with_viewed_course(hourly_page_views, catalog)
        .groupBy("course_id")
        .agg(
            F.sum("count").alias("total_views"),
            hour_profile(F.col("hour"), F.col("count")).alias("profile"),
        )
    )
    max_views = F.array_max("profile")
    min_views = F.array_min("profile")
    return course_profiles.select(
        "course_id",
        "total_views",
        earliest_hour_with("profile", max_views).alias("peak_hour"),
        max_views.alias("peak_views"),
        earliest_hour_with("profile", min_views).alias("quiet_hour"),
        min_views.alias("quiet_views"),
    )


def build_hourly_series(visits: DataFrame, start: date, end: date) -> DataFrame:
    """Count `total_visits` for every hour in an inclusive date range, with `hour_start` and a 0-based `slot`."""
    origin = timestamp_ntz_literal(start)
    hourly_counts = _count_visits_per_slot(
        visits.filter(in_date_range("visit_time", start, end)),
        units_between(origin, "visit_time", HOUR),
        ((end - start).days + 1) * HOURS_PER_DAY,
    )
    return hourly_counts.withColumn("hour_start", origin + F.lit(HOUR) * F.col("slot"))


def detect_traffic_anomalies(
    visits: DataFrame,
    start: date,
    end: date,
    lookback_weeks: int = 4,
    factor: float = 2,
    margin: int = 10,
) -> DataFrame:
    """Flag hours that deviate from their baseline, the hour-of-week median over the prior `lookback_weeks`.

    An hour is a `spike` if visits >= `factor` * baseline + `margin`, and a `drop` if
    baseline >= `factor` * visits + `margin`. Empty hours are zero-filled so outages are detected.
    """
    hour_of_week_window = Window.partitionBy(F.col("slot") % HOURS_PER_WEEK).orderBy(
        "slot"
    )
    baseline = F.percentile("total_visits", 0.5).over(
        hour_of_week_window.rowsBetween(-lookback_weeks, -1)
    )
    actual = F.col("total_visits")
    expected = F.col("usual_visits")
    flag = (
        F.when(actual >= factor * expected + margin, "spike")
        .when(expected >= factor * actual + margin, "drop")
        .otherwise("normal")
    )
    return (
        build_hourly_series(visits, start - lookback_weeks * WEEK, end)
        .withColumn("usual_visits", baseline)
        .filter(F.col("hour_start") >= timestamp_ntz_literal(start))
        .select("hour_start", actual, expected, flag.alias("flag"))
    )
