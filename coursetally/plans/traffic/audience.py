"""Exact counts of active, returning and concurrent users.

Visits are first reduced to one row per user and time bucket (a day, a week or a few minutes). This
limits skew: even a shared account has at most one row per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import safe_divide
from coursetally.functions.times import day_of, week_start
from coursetally.operators.spans import compute_concurrency


def filter_signed_in(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null `user_id` and `visit_time`."""
    return visits.filter(all_not_null("user_id", "visit_time"))


def count_active_users(
    visits: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with visits, count new users and rolling distinct users over each of `window_days`.

    Each user is counted once per day, via their latest visit as of that day. Grouping visits by how long
    they remain the latest makes distinct counts additive and avoids exploding each row into 30 windows.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next_visit = F.datediff(F.lead("day").over(user_window), "day")
    user_counts = (
        filter_signed_in(visits)
        .select("user_id", day_of("visit_time").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(days_to_next_visit, F.lit(max(window_days))).alias("latest_for"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "latest_for", "is_first")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    age = F.col("age")
    return (
        user_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add("day", age).alias("visit_date"))
        .agg(
            F.min(age).alias("least_age"),
            count_users_if(F.col("is_first") & (age == 0)).alias("new_users"),
            *(
                count_users_if(age < days).alias(f"users_{days}d")
                for days in window_days
            ),
        )
        .filter(F.col("least_age") == 0)
        .drop("least_age")
    )


def compute_weekly_retention(visits: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first visit."""
    user_weeks = (
        filter_signed_in(visits)
        .select("user_id", week_start("visit_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        user_weeks.groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", safe_divide("active_users", "cohort_size"))
    )


def compute_peak_concurrency(
    visits: DataFrame, visit_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute each day's peak concurrent user count and the time it was first reached."""
    if timedelta(days=1) % visit_duration:
        raise ValueError(f"A stay of {visit_duration} does not divide a day")
    concurrency = compute_concurrency(
        filter_signed_in(visits), "user_id", "visit_time", visit_duration
    )
    peak = F.min(F.struct((-F.col("level")).alias("negated"), "instant"))
    return concurrency.groupBy(day_of("instant").alias("visit_date")).agg(
        F.max("level").alias("peak_users"), peak["instant"].alias("peak_time")
    )
