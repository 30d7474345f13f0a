"""Purchase propensity model: each visitor's probability of buying in the next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetally.functions.money import or_zero
from coursetally.functions.times import day_of, timestamp_ntz_literal
from coursetally.operators.evaluation import truncate_lineage
from coursetally.plans.staging.sales import filter_completed
from coursetally.plans.traffic.audience import filter_signed_in


def _aggregate_daily_user_activity(
    visits: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Count visits and purchases per user and day before `cutoff`."""
    one, zero = F.lit(1), F.lit(0)
    user_visits = filter_signed_in(visits).filter(
        F.col("visit_time") < timestamp_ntz_literal(cutoff)
    )
    purchases = filter_completed(orders, "user_id").filter(F.col("sale_date") < cutoff)
    return (
        user_visits.select("user_id", day_of("visit_time"), one, zero)
        .union(purchases.select("user_id", "sale_date", zero, one))
        .toDF("user_id", "day", "visits", "purchases")
        .groupBy("user_id", "day")
        .agg(F.sum("visits").alias("visits"), F.sum("purchases").alias("purchases"))
    )


def _feature_aggregates() -> dict[str, Column]:
    """Return feature expressions that aggregate a user's daily activity strictly before `cutoff`."""
    age_days = F.datediff("cutoff", "day")
    has_visit = (age_days > 0) & (F.col("visits") > 0)
    has_purchase = (age_days > 0) & (F.col("purchases") > 0)

    def decayed_count(condition: Column, half_life: int) -> Column:
        return F.sum(F.when(condition, F.pow(0.5, age_days / half_life)))

    return {
        "all_visits": F.sum(F.when(has_visit, F.col("visits"))),
        "all_purchases": F.sum(F.when(has_purchase, F.col("purchases"))),
        "days_away": F.min(F.when(has_visit, age_days)),
        "days_known": F.max(F.when(has_visit, age_days)),
        **{
            f"visit_days_{days}": decayed_count(has_visit, days)
            for days in (7, 30, 120)
        },
        **{
            f"purchase_days_{days}": decayed_count(has_purchase, days)
            for days in (30, 120)
        },
    }


def _build_feature_snapshots(
    daily_activity: DataFrame, start: date, training_months: int
) -> DataFrame:
    """Build point-in-time features and labels per visitor at `start` and each earlier monthly cutoff."""
    day, cutoff = F.col("day"), F.col("cutoff")
    in_prior_month = (day >= F.add_months(cutoff, -1)) & (day < cutoff)
    in_label_month = (day >= cutoff) & (day < F.add_months(cutoff, 1))
    return (
        daily_activity.repartition("user_id")
        .withColumn(
            "months_back", F.explode(F.sequence(F.lit(0), F.lit(training_months)))
        )
        .withColumn("cutoff", F.add_months(F.lit(start), -F.col("months_back")))
        .groupBy("user_id", "months_back")
        .agg(
            or_zero(F.sum(F.when(in_prior_month, F.col("visits")))).alias(
                "recent_visits"
            ),
            F.max(in_label_month & (F.col("purchases") > 0))
            .cast("double")
            .alias("label"),
            *(
                F.log1p(or_zero(expr)).alias(name)
                for name, expr in _feature_aggregates().items()
            ),
        )
        .filter(F.col("all_visits") > 0)
    )


def score_purchase_propensity(
    visits: DataFrame, orders: DataFrame, start: date, training_months: int = 3
) -> DataFrame:
    """Return the next-month purchase probability (`score`) of each user who visited before `start`.

    Trains a logistic regression on the preceding `training_months`. Features are computed as of
    the start of each month, and the label is whether the visitor made a purchase during it.
    """
    snapshots = truncate_lineage(
        _build_feature_snapshots(
            _aggregate_daily_user_activity(visits, orders, start),
            start,
            training_months,
        )
    )
    examples = VectorAssembler(
        inputCols=list(_feature_aggregates()), outputCol="features"
    ).transform(snapshots)
    training_set = examples.filter("months_back > 0")
    scoring_set = examples.filter("months_back = 0")

    (base_rate,) = training_set.agg(or_zero(F.avg("label"))).first()
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
            training_set
        )
        scored = model.transform(scoring_set).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = scoring_set.withColumn("score", F.lit(base_rate))
    return scored.select("user_id", "recent_visits", "score")
