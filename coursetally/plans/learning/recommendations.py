"""Course recommendations from association rules, with a best-seller fallback."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.operators.evaluation import materialize
from coursetally.operators.joins import null_safe_join
from coursetally.operators.ordering import with_global_row_number
from coursetally.operators.skew import KeyedWindowOps, apply_with_skew_handling
from coursetally.plans.staging.sales import filter_completed

# Smoothing pseudo-count added to each course's buyer count, so rarely bought courses do not get inflated confidence.
_PRIOR_BUYERS = 5


def _with_purchase_number(bought: DataFrame, history: KeyedWindowOps) -> DataFrame:
    with_increment = bought.withColumn("one", F.lit(1))
    return history.with_running_total(
        with_increment, "one", ["bought_on", "course_id"], "turn"
    )


def _mine_association_rules(
    user_courses: DataFrame,
    course_ranks: DataFrame,
    max_gap: int,
    n_rules: int,
    min_support: int,
) -> DataFrame:
    """Return each course's top rules; `confidence` is the smoothed share of its buyers who bought `suggested`.

    Only courses at most `max_gap` purchases apart are paired, so pairs per buyer grow linearly, not quadratically.
    """
    next_purchase_numbers = F.explode(
        F.sequence(F.col("turn") + 1, F.col("turn") + max_gap)
    ).alias("turn")
    prior_purchases = user_courses.select(
        "member", next_purchase_numbers, F.col("set").alias("near")
    )
    co_purchases = user_courses.join(prior_purchases, ["member", "turn"])
    pairs = co_purchases.select(
        F.stack(F.lit(2), "set", "near", "near", "set").alias("set", "suggested")
    )
    pair_counts = pairs.groupBy("set", "suggested").agg(F.count("*").alias("common"))
    rule_rank = F.row_number().over(
        Window.partitionBy("set").orderBy(F.desc("common"), "suggested")
    )
    ranked_rules = pair_counts.filter(F.col("common") >= min_support).withColumn(
        "place", rule_rank
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    confidence = (
        (F.col("common") / (F.col("count") + _PRIOR_BUYERS))
        .cast("decimal(7,6)")
        .alias("confidence")
    )
    top_rules = ranked_rules.filter(F.col("place") <= n_rules)
    return null_safe_join(top_rules, course_ranks, ["set"]).select(
        "set", "suggested", confidence
    )


def _get_best_seller_candidates(user_courses: DataFrame, k: int) -> DataFrame:
    """Return candidate popularity ranks per user, covering the top `k` courses they do not own.

    For a user with n courses, these are in the top n + k, each at most `k` ranks after rank 0 or an
    owned course. This avoids holding the entire ranking in one row for a shared account.
    """
    counts = user_courses.groupBy("member").count()
    top_owned = null_safe_join(user_courses, counts, ["member"]).filter(
        F.col("set") < F.col("count") + k
    )
    start_ranks = top_owned.select("member", "set").union(
        counts.select("member", F.lit(0))
    )
    candidate_ranks = F.sequence(F.col("set") + 1, F.col("set") + k)
    return start_ranks.select("member", F.explode(candidate_ranks).alias("suggested"))


def recommend_courses(
    orders: DataFrame,
    before: date,
    k: int = 5,
    max_gap: int = 5,
    n_rules: int = 20,
    min_support: int = 3,
) -> DataFrame:
    """Recommend the top `k` unowned courses to each user with a purchase `before` the given date.

    A candidate's score is the summed confidence of the rules from the user's courses to it. Best
    sellers pad short lists, and popularity breaks ties. Training and scoring use every purchase of
    every buyer and scale linearly with the number of purchases.
    """
    history = filter_completed(orders, "user_id", "course_id").filter(
        F.col("sale_date") < before
    )
    by_user_course = history.groupBy(F.col("user_id").alias("member"), "course_id")
    first_purchases = materialize(
        by_user_course.agg(F.min("sale_date").alias("bought_on"))
    )
    # From here on, courses are identified by their popularity rank (the `set` column).
    buyer_counts = first_purchases.groupBy("course_id").count()
    course_ranks = materialize(
        with_global_row_number(buyer_counts, [F.desc("count"), "course_id"], "set")
    )
    numbered_purchases = apply_with_skew_handling(
        first_purchases, ["member"], _with_purchase_number
    )
    user_courses = materialize(
        null_safe_join(numbered_purchases, course_ranks, ["course_id"]).select(
            "set", "member", "turn"
        )
    )

    rule_candidates = null_safe_join(
        user_courses,
        _mine_association_rules(
            user_courses, course_ranks, max_gap, n_rules, min_support
        ),
        ["set"],
    ).drop("set", "turn")
    exclusions = user_courses.select(
        "member", F.col("set").alias("suggested"), F.lit(True).alias("owns")
    )
    rank_window = Window.partitionBy("member").orderBy(
        F.desc_nulls_last("score"), "suggested"
    )
    recommendations = (
        rule_candidates.unionByName(
            _get_best_seller_candidates(user_courses, k), allowMissingColumns=True
        )
        .unionByName(exclusions, allowMissingColumns=True)
        .groupBy("member", "suggested")
        .agg(F.sum("confidence").alias("score"), F.count("owns").alias("owns"))
        .filter(F.col("owns") == 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .select(
            F.col("member").alias("user_id"),
            "position",
            F.col("suggested").alias("set"),
        )
    )
    return null_safe_join(recommendations, course_ranks, ["set"]).select(
        "user_id", "position", "course_id"
    )
