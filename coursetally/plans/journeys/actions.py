"""Funnels and transitions in the activity log. A user's actions are ordered by time, then by log id."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import safe_divide
from coursetally.functions.times import day_of, units_between
from coursetally.operators.joins import null_safe_join
from coursetally.operators.quantiles import exact_median
from coursetally.operators.sequences import consecutive_pairs
from coursetally.plans.journeys.sessions import SESSION_GAP

# The event types of the funnel, in order.
LOGIN = "login"
BANNER_CLICK = "click_banner"
PURCHASE = "purchase"


def compute_banner_funnel(activity_log: DataFrame) -> DataFrame:
    """Count daily users at each step of the login, banner click and purchase funnel.

    A user completes the funnel if and only if a click falls between their first login and last
    purchase of the day, so two aggregates are enough and no per-user sort is needed.
    """
    actions = activity_log.filter(all_not_null("user_id", "logged_at")).select(
        "user_id",
        day_of("logged_at").alias("activity_date"),
        "event_type",
        F.struct("logged_at", "log_id").alias("at"),
    )
    event_type = F.col("event_type")
    user_day_keys = ["user_id", "activity_date"]

    def get_event_time(target_type: str) -> Column:
        return F.when(event_type == target_type, F.col("at"))

    bounds = (
        actions.filter(event_type.isin(LOGIN, PURCHASE))
        .groupBy(*user_day_keys)
        .agg(
            F.min(get_event_time(LOGIN)).alias("login"),
            F.max(get_event_time(PURCHASE)).alias("purchase"),
        )
        .filter(all_not_null("login"))
    )
    clicks_after_login = (
        null_safe_join(
            actions.filter(event_type == BANNER_CLICK), bounds, user_day_keys
        )
        .filter(F.col("at") > F.col("login"))
        .select(
            *user_day_keys,
            F.when(F.col("at") < F.col("purchase"), 3).otherwise(2).alias("step")
        )
    )
    return (
        clicks_after_login.union(
            actions.filter(event_type == LOGIN).select(*user_day_keys, F.lit(1))
        )
        .groupBy(*user_day_keys)
        .agg(F.max("step").alias("step"))
        .groupBy("activity_date")
        .agg(
            F.count("*").alias("login_users"),
            F.count_if(F.col("step") >= 2).alias("banner_users"),
            F.count_if(F.col("step") == 3).alias("purchase_users"),
        )
    )


def count_action_transitions(
    activity_log: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions between event types within `max_gap`, with their share and median elapsed time."""
    actions = activity_log.filter(all_not_null("user_id", "event_type", "logged_at"))
    gap_micros = units_between(
        "earlier.logged_at", "later.logged_at", timedelta(microseconds=1)
    )
    transitions = consecutive_pairs(
        actions, "user_id", "logged_at", ["log_id", "event_type"], max_gap
    ).select(
        F.col("earlier.event_type").alias("from_event"),
        F.col("later.event_type").alias("to_event"),
        gap_micros.alias("pause"),
    )
    total_outgoing = F.sum("n").over(Window.partitionBy("from_event"))
    return exact_median(transitions, "pause", ["from_event", "to_event"]).select(
        "from_event",
        "to_event",
        F.col("n").alias("n_steps"),
        safe_divide("n", total_outgoing).alias("step_share"),
        (F.col("median") / 1e6).alias("median_seconds"),
    )
