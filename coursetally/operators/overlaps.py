"""Exact set similarity self-join.

A self-join on member is quadratic in the highest member degree (the number of sets containing the
member), such as a shared account that has viewed the whole catalog. Positional filtering (Xiao et
al., "Efficient similarity joins for near duplicate detection", 2008) avoids that with no false
negatives. With each set's members sorted by ascending degree, a member's `reach` is the length of
the suffix starting at it. The overlap of two sets cannot exceed the `reach` of their first common
member in either set.

The sets of a hot (high-degree) member are therefore grouped by `size` and `reach`, and only groups
that could meet the threshold are joined. Skipped members are looked up afterwards for the remaining
candidate pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.money import or_zero
from coursetally.operators.evaluation import materialize
from coursetally.operators.joins import null_safe_join

_PAIR_COLUMNS = ["set_a", "set_b", "size_a", "size_b"]


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum intersection size and Jaccard similarity for a pair of sets to match."""

    min_common: int = 1
    min_jaccard: Fraction = Fraction(0)

    def holds(self, overlap: Column, union_size: Column) -> Column:
        ratio = self.min_jaccard
        return (overlap >= self.min_common) & (
            overlap * ratio.denominator >= union_size * ratio.numerator
        )

    def holds_for_pair(self, overlap: Column) -> Column:
        return self.holds(overlap, F.col("size_a") + F.col("size_b") - overlap)


def _with_membership_stats(
    memberships: DataFrame, threshold: OverlapThreshold, degree_cutoff: int
) -> DataFrame:
    """Add each member's `degree` and `reach`, and each set's `size` and `tail` length.

    The tail contains the members that are far cheaper to look up than to self-join. All other
    members get the full set size as their `reach`, so they are never skipped. Suffix lengths come
    from a degree histogram, which stays small even for a set that contains most of the members.
    """
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    degree_bin = F.when(F.col("degree") > degree_cutoff, F.col("degree")).otherwise(0)
    with_degrees = null_safe_join(memberships, degrees, ["member"]).withColumn(
        "level", degree_bin
    )
    set_window = Window.partitionBy("set")
    suffix_length = F.sum("count").over(set_window.orderBy(F.desc("level")))
    histogram = (
        with_degrees.groupBy("set", "level")
        .count()
        .withColumn(
            "reach",
            F.when(F.col("level") > degree_cutoff * suffix_length, suffix_length),
        )
        .withColumns(
            {
                "size": F.sum("count").over(set_window),
                "tail": or_zero(F.max("reach").over(set_window)),
            }
        )
    )
    return (
        null_safe_join(with_degrees, histogram, ["set", "level"])
        .filter((F.col("degree") > 1) & (F.col("size") >= threshold.min_common))
        .select(
            "set",
            "member",
            "degree",
            "size",
            "tail",
            F.coalesce("reach", "size").alias("reach"),
        )
    )


def _with_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != "member"}
    )


def _generate_candidate_pairs(df: DataFrame, is_candidate: Column) -> DataFrame:
    """Generate only the pairs of each member's sets that satisfy `is_candidate`.

    Large groups are salted to distribute their pairs across tasks.
    """
    group_keys = ["member", "size", "reach"]
    groups = df.groupBy(group_keys).agg(F.ceil(F.sqrt(F.count("*"))).alias("salts"))
    group_pairs = (
        _with_column_suffix(groups, "a")
        .join(_with_column_suffix(groups, "b"), "member")
        .filter(is_candidate)
    )
    left = null_safe_join(
        _with_column_suffix(df, "a"), group_pairs, ["member", "size_a", "reach_a"]
    )
    left = left.withColumn(
        "salt_b", F.explode(F.sequence(F.lit(0), F.col("salts_b") - 1))
    )
    right = null_safe_join(df, groups, group_keys).withColumn(
        "salt", F.pmod(F.xxhash64("set"), "salts")
    )
    return left.join(
        _with_column_suffix(right.drop("salts"), "b"),
        ["member", "size_b", "reach_b", "salt_b"],
    )


def _count_candidate_overlaps(
    stats: DataFrame, threshold: OverlapThreshold, degree_cutoff: int
) -> DataFrame:
    """Return candidate pairs with `counted`, the number of common members that pass the positional filter."""
    is_candidate = threshold.holds_for_pair(F.least("reach_a", "reach_b"))
    regular = stats.filter(F.col("degree") <= degree_cutoff)
    hot = stats.filter(
        (F.col("degree") > degree_cutoff)
        & threshold.holds(F.col("reach"), F.col("size"))
    )
    pairs = (
        _with_column_suffix(regular, "a")
        .join(_with_column_suffix(regular, "b"), "member")
        .filter(is_candidate)
    )
    return (
        pairs.union(_generate_candidate_pairs(hot, is_candidate).select(pairs.columns))
        .filter(F.col("set_a") < F.col("set_b"))
        .groupBy(*_PAIR_COLUMNS, F.greatest("tail_a", "tail_b").alias("most_skipped"))
        .agg(F.count("*").alias("counted"))
        .filter(threshold.holds_for_pair(F.col("counted") + F.col("most_skipped")))
    )


def find_overlapping_sets(
    memberships: DataFrame, threshold: OverlapThreshold, degree_cutoff: int = 64
) -> DataFrame:
    """Find all pairs of sets that meet `threshold`, given distinct non-null (`set`, `member`) rows.

    Returns `set_a` < `set_b`, `size_a`, `size_b` and `common`. Members of at most `degree_cutoff`
    sets use a plain self-join; the cutoff does not affect the result. `memberships` is read several
    times, so it should be materialized.
    """
    stats = materialize(_with_membership_stats(memberships, threshold, degree_cutoff))
    hot = stats.filter(F.col("degree") > degree_cutoff)
    tails = hot.filter(F.col("reach") <= F.col("tail")).select(
        F.col("set").alias("own"), "member", "reach"
    )
    lookup = hot.select(
        F.col("set").alias("other"), "member", F.col("reach").alias("other_reach")
    )

    both_directions = F.stack(F.lit(2), "set_a", "set_b", "set_b", "set_a").alias(
        "own", "other"
    )
    candidates = _count_candidate_overlaps(stats, threshold, degree_cutoff).select(
        "*", both_directions
    )
    joined = null_safe_join(
        null_safe_join(candidates, tails, ["own"], "left"),
        lookup,
        ["other", "member"],
        "left",
    )
    # A member skipped in both sets matches in both directions, so count it only from `set_a`.
    is_skipped_match = F.col("other_reach").isNotNull() & ~threshold.holds_for_pair(
        F.col("reach")
    )
    is_first_match = threshold.holds_for_pair(F.col("other_reach")) | (
        F.col("own") < F.col("other")
    )
    return (
        joined.groupBy(*_PAIR_COLUMNS)
        .agg(
            (F.max("counted") + F.count_if(is_skipped_match & is_first_match)).alias(
                "common"
            )
        )
        .filter(threshold.holds_for_pair(F.col("common")))
    )
