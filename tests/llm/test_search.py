import numpy as np
import pytest
from pyspark.sql import functions as F

from coursetally.llm import mtree, search
from coursetally.operators.evaluation import materialize
from tests.support import assert_rows


def brute_force_top_k(rows, queries, k):
    expected = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, x)), vec_id)
            for vec_id, x in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return expected


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn(
        "shard", F.lit("other")
    )


def test_top_k_matches_brute_force_with_ties_duplicates_and_unequal_norms(
    spark, spread_out
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (600, 4)) * rng.integers(1, 9, (600, 1))
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (7, vectors[7].tolist()),
        (700, [0] * 4),
        (720, []),
        (740, [5] * 6),
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    invalid_rows = [(760, None), (780, [1, None, 1, 1]), (None, [9, 9, 9, 9])]
    index_df = materialize(
        search.build_index(
            make_vectors_df(spark, rows + invalid_rows), shard_size=150, page_size=4
        )
    )
    result_df = search.top_k(
        index_df, make_vectors_df(spark, queries * 2 + invalid_rows), k=7, block_size=10
    )
    assert_rows(result_df, brute_force_top_k(rows, queries, 7))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(0, [2**31, 1]), (1, [2**31, 2]), (2, [2**31, 3])]]
)
def test_top_k_handles_fewer_than_k_rows_and_scores_beyond_double_precision(
    spark, rows
):
    result_df = search.top_k(
        search.build_index(make_vectors_df(spark, rows)),
        make_vectors_df(spark, rows),
        k=5,
    )
    assert_rows(result_df, brute_force_top_k(rows, rows, 5))


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(1, [3, 4])] * 400 + [(0, [1, 1]), (2, [9, 9])]
    index_df = materialize(
        search.build_index(make_vectors_df(spark, rows), shard_size=50)
    )
    shard_sizes_df = (
        index_df.filter("is_leaf").groupBy("shard").agg(F.sum(F.size("targets")))
    )
    assert max(size for _, size in shard_sizes_df.collect()) < 100
    assert_rows(
        search.top_k(index_df, make_vectors_df(spark, rows[-3:]), k=3),
        brute_force_top_k(rows, rows[-3:], 3),
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_overflowing_values(
    spark,
):
    components = [0.5, -0.01, float("nan"), float("-inf"), None, 1e30]
    df = spark.createDataFrame([(components,)], "x array<float>")
    assert df.select(search.quantize(F.col("x"))).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_stored_distances_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centers = rng.integers(-500, 500, (40, 8))
    vectors = np.repeat(centers, 100, axis=0) + rng.integers(-5, 6, (4000, 8))
    ids = np.arange(4000)
    pages = mtree.build_tree(ids, vectors, page_size=8)
    assert max(len(page.targets) for page in pages) <= 8

    searcher = mtree.BestFirstSearch(pages, ids[:3], vectors[:3], k=5)
    expected = brute_force_top_k(
        list(enumerate(vectors.tolist())), enumerate(vectors[:3].tolist()), 5
    )
    assert searcher.run().T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    assert searcher.n_computed < 0.35 * 3 * len(vectors)
