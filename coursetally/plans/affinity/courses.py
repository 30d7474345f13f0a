"""Pairs and clusters of courses with overlapping buyers or viewers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import safe_divide
from coursetally.operators.evaluation import materialize
from coursetally.operators.graph import connected_components
from coursetally.operators.overlaps import OverlapThreshold, find_overlapping_sets
from coursetally.plans.staging.sales import filter_completed
from coursetally.plans.staging.visits import with_viewed_course

BUNDLE_THRESHOLD = OverlapThreshold(min_common=2, min_jaccard=Fraction(1, 5))
SIMILAR_AUDIENCE_THRESHOLD = OverlapThreshold(min_jaccard=Fraction(3, 10))


def _build_course_user_sets(df: DataFrame) -> DataFrame:
    """Materialize the distinct course-user pairs as (`set`, `member`) rows."""
    memberships = df.select(
        F.col("course_id").alias("set"), F.col("user_id").alias("member")
    )
    return materialize(memberships.distinct())


def find_co_purchased_courses(orders: DataFrame, min_common: int = 3) -> DataFrame:
    """Find course pairs with common buyers; `lift` is the ratio of observed to expected overlap."""
    buyers = _build_course_user_sets(filter_completed(orders, "user_id", "course_id"))
    total_buyers = buyers.agg(F.count_distinct("member")).scalar()
    return find_overlapping_sets(buyers, OverlapThreshold(min_common)).select(
        F.col("set_a").alias("course_a"),
        F.col("set_b").alias("course_b"),
        F.col("common").alias("common_buyers"),
        F.col("size_a").alias("buyers_a"),
        F.col("size_b").alias("buyers_b"),
        (safe_divide("common", "size_a") * safe_divide(total_buyers, "size_b")).alias(
            "lift"
        ),
    )


def find_bundles(
    orders: DataFrame, threshold: OverlapThreshold = BUNDLE_THRESHOLD
) -> DataFrame:
    """Assign each sold course to a bundle: its connected component in the buyer overlap graph."""
    buyers = _build_course_user_sets(filter_completed(orders, "user_id", "course_id"))
    edges = find_overlapping_sets(buyers, threshold).select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b")
    )
    courses = buyers.select(F.col("set").alias("node")).distinct()
    return courses.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("course_id"),
        F.coalesce("component", "node").alias("bundle_id"),
        F.coalesce("component_size", F.lit(1)).alias("bundle_size"),
    )


def find_similar_audiences(
    visits: DataFrame,
    catalog: DataFrame,
    threshold: OverlapThreshold = SIMILAR_AUDIENCE_THRESHOLD,
) -> DataFrame:
    """Find pairs of catalog courses whose viewer overlap meets `threshold`, with their Jaccard `similarity`."""
    viewers = _build_course_user_sets(
        with_viewed_course(visits.filter(all_not_null("user_id")), catalog)
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("common")
    return find_overlapping_sets(viewers, threshold).select(
        F.col("set_a").alias("course_a"),
        F.col("set_b").alias("course_b"),
        safe_divide("common", union_size).alias("similarity"),
    )
