"""Anomaly detection for automated or shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.times import day_of
from coursetally.operators.evaluation import truncate_lineage
from coursetally.operators.joins import null_safe_join
from coursetally.plans.journeys.actions import LOGIN
from coursetally.plans.traffic.audience import filter_signed_in

SIGNALS = [
    "peak_hour_events",
    "peak_day_events",
    "peak_day_hours",
    "peak_day_logins",
    "mixed_device_hours",
]

# Floor each signal's scale at ln(2), a doubling, so that signals with little spread are not amplified.
_MIN_SCALE = 0.693


def compute_account_signals(visits: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Return `n_events` (visits and actions) and the `SIGNALS` for each account.

    The signals are the maximum events per hour and per day, the maximum active hours and logins
    per day, and the number of hours in which the account used more than one device.
    """
    page_views = filter_signed_in(visits).select(
        "user_id", F.col("visit_time").alias("at"), "device"
    )
    actions = activity_log.filter(all_not_null("user_id", "logged_at")).select(
        "user_id", F.col("logged_at").alias("at"), "event_type"
    )
    device_hash = F.when(all_not_null("device"), F.xxhash64("device"))
    return (
        page_views.unionByName(actions, allowMissingColumns=True)
        .groupBy("user_id", day_of("at").alias("day"), F.hour("at"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == LOGIN).alias("logins"),
            (F.min(device_hash) != F.max(device_hash)).alias("mixed"),
        )
        .repartition("user_id")
        .groupBy("user_id", "day")
        .agg(
            F.sum("events").alias("events"),
            F.max("events").alias("peak_hour"),
            F.count("*").alias("hours"),
            F.sum("logins").alias("logins"),
            F.count_if("mixed").alias("mixed"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("n_events"),
            F.max("peak_hour").alias("peak_hour_events"),
            F.max("events").alias("peak_day_events"),
            F.max("hours").alias("peak_day_hours"),
            F.max("logins").alias("peak_day_logins"),
            F.sum("mixed").alias("mixed_device_hours"),
        )
    )


def score_accounts(
    visits: DataFrame, activity_log: DataFrame, threshold: float = 2.5
) -> DataFrame:
    """Return `compute_account_signals` with an anomaly `score`, its `main_signal` and `is_unusual`.

    The baseline is estimated from all accounts using quantiles, which are robust to outliers. Each
    signal is log-transformed and scaled to 0 at or below the median and 1 at the 95th percentile.
    The score is the root mean square of the scaled signals.
    """
    accounts = truncate_lineage(compute_account_signals(visits, activity_log))
    baselines = accounts.agg(
        *(F.percentile_approx(F.log1p(name), [0.5, 0.95]) for name in SIGNALS)
    ).first()

    deviations = []
    for name, quantiles in zip(SIGNALS, baselines, strict=True):
        median, p95 = quantiles or (0.0, 0.0)
        deviation = F.greatest(F.log1p(name) - median, F.lit(0.0)) / max(
            p95 - median, _MIN_SCALE
        )
        deviations.append(
            F.struct(deviation.alias("size"), F.lit(name).alias("signal"))
        )
    score = F.sqrt(
        sum(deviation["size"] ** 2 for deviation in deviations) / len(deviations)
    )
    return accounts.withColumns(
        {
            "score": score,
            "main_signal": F.when(score > 0, F.greatest(*deviations)["signal"]),
            "is_unusual": score >= threshold,
        }
    )


def exclude_unusual_accounts(visits: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop visits by flagged accounts for the traffic reports. Anonymous visits are kept."""
    return null_safe_join(
        visits, scores.filter("is_unusual").select("user_id"), ["user_id"], "left_anti"
    )
