import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from coursetally.operators.overlaps import OverlapThreshold, find_overlapping_sets
from tests.support import assert_rows

RULES = [
    OverlapThreshold(3),
    OverlapThreshold(2, Fraction(1, 5)),
    OverlapThreshold(1, Fraction(3, 10)),
]


@pytest.mark.parametrize("busy_above", [1, 6, 1000])
@pytest.mark.parametrize("rule", RULES, ids=["count", "both", "share"])
def test_pairs_match_brute_force_for_any_hot_member_threshold(
    spark, spread_out, rule, busy_above
):
    rng = random.Random(5)
    probabilities = [0.9, 0.6, 0.6, 0.3, 0.3, *[0.08] * 40]
    sets = {
        set_id: {m for m, p in enumerate(probabilities) if rng.random() < p}
        for set_id in range(60)
    }
    sets[60] = set(range(len(probabilities)))
    expected = [
        (a, b, len(sets[a]), len(sets[b]), n_common)
        for a, b in itertools.combinations(sets, 2)
        if (n_common := len(sets[a] & sets[b])) >= rule.min_common
        and n_common >= rule.min_jaccard * len(sets[a] | sets[b])
    ]
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    assert expected
    memberships_df = spark.createDataFrame(rows, "set int, member int")
    assert_rows(find_overlapping_sets(memberships_df, rule, busy_above), expected)


@pytest.mark.parametrize("rule", RULES, ids=["count", "both", "share"])
def test_member_of_every_set_is_counted_without_generating_candidate_pairs(spark, rule):
    """A self-join on member -1 would generate five billion candidate pairs."""
    pair_id = F.floor(F.col("id") / 2)
    members = F.array(F.lit(-1), *(pair_id * 3 + n for n in range(3)))
    df = spark.range(100_000).select(
        F.col("id").alias("set"), F.explode(members).alias("member")
    )
    result_df = (
        find_overlapping_sets(df, rule)
        .groupBy(F.col("set_b") - F.col("set_a"), "common")
        .count()
    )
    assert_rows(result_df, [(1, 4, 50_000)])


@pytest.mark.parametrize(
    ("rule", "n_shared", "n_own"), [(RULES[2], 1, 2), (RULES[1], 2, 6)]
)
def test_prunes_pairs_of_small_sets_below_jaccard_threshold(
    spark, rule, n_shared, n_own
):
    """Only pairs with set 0, which contains just the shared members, meet the Jaccard threshold."""
    shared_members = F.sequence(F.lit(-n_shared), F.lit(-1))
    unique_members = F.when(
        F.col("id") > 0, F.sequence(F.col("id") * 10 + 1, F.col("id") * 10 + n_own)
    )
    members = F.concat(shared_members, F.coalesce(unique_members, F.array()))
    df = spark.range(100_000).select(
        F.col("id").alias("set"), F.explode(members).alias("member")
    )
    assert_rows(
        find_overlapping_sets(df, rule).groupBy("set_a", "common").count(),
        [(0, n_shared, 99_999)],
    )
