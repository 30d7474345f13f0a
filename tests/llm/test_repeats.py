import random
from collections import Counter
from itertools import count, groupby

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps

from coursetally.llm.repeats import partition_into_chunks, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support import assert_rows, get_executed_plan


def reference_remove_repeats(rows, window):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = [False] * len(text)
        for i in range(len(text) - window + 1):
            if ngram_counts[text[i : i + window]] > 1:
                removed[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        cleaned_text = b" ".join(
            word for word, is_removed in zip(text, removed) if not is_removed
        ).decode()
        yield doc_id, len(text), sum(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], cleaned_text


def assert_matches_reference(spark, rows, window, **options):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), window, **options
    ).collect()
    assert_rows(
        [(*row[:3], [*map(tuple, row[3])], row[4]) for row in actual],
        reference_remove_repeats(rows, window),
    )
    return actual


def test_removes_repeats_of_at_least_window_length_at_any_offset(spark, spread_out):
    rows = list(EDGE_CASE_ROWS)
    for offset in range(19):
        for length in (34, 35, 36):
            passage = generate_words(1000 * length + offset, length)
            for prefix_length in (offset, 3):
                unique_words = [f"own{len(rows)}-{i}" for i in range(prefix_length + 2)]
                rows.append(
                    (len(rows), " ".join(unique_words[2:] + passage + unique_words[:2]))
                )
    rows += [
        (500, " ".join(generate_words(7, 40) + ["between"] + generate_words(7, 40))),
        (501, "la " * 36),
        (502, "lo " * 35),
    ]
    rows += [
        (600 + i, "\n".join(generate_words(i, i % 23) + generate_words(8, 60)))
        for i in range(80)
    ]
    actual = assert_matches_reference(spark, rows, 35, chunk_bytes=20_000)
    assert {0, 35, 36, 80} <= {row["n_removed"] for row in actual}


@pytest.mark.parametrize("window", [1, 2, 6, 7])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "A", "b" * 9, "b" * 40, "b" * 39 + "c"]
    assert_matches_reference(
        spark,
        [(i, " ".join(rng.choices(vocabulary, k=i % 40))) for i in range(150)],
        window,
    )


def test_result_is_independent_of_row_order_in_each_stage(spark, monkeypatch):
    """Row order is nondeterministic on a cluster because it depends on shuffle block fetch order."""
    original_apply = PandasCogroupedOps.applyInArrow
    seeds = count()

    def apply_permuted(grouped, func, schema):
        rng = np.random.default_rng(next(seeds))

        def call_with_permuted_rows(chunk, matches):
            return func(chunk.take(rng.permutation(len(chunk))), matches)

        return original_apply(grouped, call_with_permuted_rows, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_permuted)
    assert_matches_reference(
        spark,
        [
            (i, " ".join(generate_words(i, i) + generate_words(i % 40, 50)))
            for i in range(60)
        ],
        35,
    )


def test_duplicate_rows_do_not_skew_chunks(spark):
    passage = " ".join(generate_words(1, 40))
    rows = [(None, passage)] * 400 + [(1, f"before {passage} after"), (2, "alone")]
    chunks_df, _ = partition_into_chunks(
        make_documents_df(spark, rows), chunk_bytes=20_000, n_tasks=8
    )
    assert max(Counter(row["chunk"] for row in chunks_df.collect()).values()) < 100
    assert_matches_reference(spark, rows, 35, chunk_bytes=20_000)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_reference(spark, rows, 35)


def test_texts_are_shuffled_once(spark, space):
    make_documents_df(spark, EDGE_CASE_ROWS).write.parquet(space.path("docs"))
    plan = get_executed_plan(
        remove_repeated_passages(spark.read.parquet(space.path("docs")))
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
