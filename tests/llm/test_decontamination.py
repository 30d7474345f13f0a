import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursetally.llm import decontamination
from coursetally.llm.tiling import greedy_tiles
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, get_executed_plan


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        lengths, best = {}, (0, 0, 0)
        for i in reversed(range(len(item))):
            for j in reversed(range(len(text))):
                if item[i] is not None and item[i] == text[j]:
                    lengths[i, j] = 1 + lengths.get((i + 1, j + 1), 0)
                    best = max(best, (lengths[i, j], -i, -j))
        length, i, j = best[0], -best[1], -best[2]
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length] = text[j : j + length] = [None] * length


@pytest.fixture(params=[0, 1 << 20], ids=["shuffle", "broadcast"])
def plan(request):
    return {"max_broadcast_bytes": request.param}


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_matches_reference(item, text, min_match):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_tiles(item, text, min_match)


def test_find_leaks_matches_brute_force_when_items_share_a_phrase(
    spark, spread_out, plan
):
    rng = random.Random(3)
    phrase = "which of these is true"
    item_bodies = [" ".join(rng.choices("abcd", k=i % 12)) for i in range(30)]
    items = [
        (i, f"{phrase} {body}" if i < 20 else f"{body} {phrase}")
        for i, body in enumerate(item_bodies)
    ]
    rows = [
        (i, " ".join([*rng.choices("abcd", k=i % 25), phrase * (i % 2)]))
        for i in range(50)
    ]
    expected = []
    for doc_id, text in rows:
        for item_id, item in items:
            coverage = sum(
                tile[2] for tile in reference_tiles(item.split(), text.split(), 3)
            ) / len(item.split())
            expected += [(doc_id, item_id, coverage)] * (coverage >= 0.6)
    docs = make_documents_df(spark, rows)
    leaks_df = decontamination.find_leaks(
        docs, make_benchmark_df(spark, items), 3, 0.6, **plan
    )
    assert 100 < len(expected) < 1000
    assert_rows(leaks_df.select("doc_id", "item_id", "coverage"), expected)


def test_detects_reordered_and_reformatted_passages_among_edge_cases(spark, plan):
    # Synthetic benchmark item.
    sentences = [
        "Which river crosses the old town?",
        "Name its oldest stone bridge.",
        "Say when Émile built it.",
    ]
    item = " ".join(sentences)
    items = make_benchmark_df(
        spark,
        [(1, item), (1, item), (2, None), (3, "One"), (None, "春眠不覺曉處處聞啼鳥")],
    )
    contaminated_rows = [
        (
            1,
            f"{sentences[2]} {generate_text(1)} {sentences[0]} {generate_text(2)} {sentences[1]}",
        ),
        (2, re.sub("[ ?.]", " —\n", item.upper())),
        (9008, f"{generate_text(3, 50_000)} {item}"),
        (None, "詩：春眠不覺曉，處處聞啼鳥。"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (3, f"{sentences[0]} " * 5)]
    docs = make_documents_df(spark, contaminated_rows * 2 + clean_rows)

    report = decontamination.build_contamination_report(docs, items, **plan)
    expected_flagged = [
        (doc_id, True, 1, doc_id and 1, 1.0) for doc_id, _ in contaminated_rows * 2
    ]
    assert_rows(
        report,
        expected_flagged + [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows],
    )
    decontaminated_df = decontamination.drop_contaminated(docs, items, **plan)
    assert decontaminated_df.dtypes == docs.dtypes
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark, plan):
    empty_docs = make_documents_df(spark, [])
    empty_items = make_benchmark_df(spark, [])
    assert (
        decontamination.find_leaks(
            empty_docs, make_benchmark_df(spark, [(1, generate_text(1))]), **plan
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            make_documents_df(spark, [(1, generate_text(1))]), empty_items, **plan
        ).count()
        == 1
    )


def test_small_benchmark_scans_corpus_once_without_shuffle(spark):
    docs = make_documents_df(spark, [(1, generate_text(1))])
    items = make_benchmark_df(spark, [(1, generate_text(1))])
    assert "Exchange" not in get_executed_plan(
        decontamination.drop_contaminated(docs, items)
    )
    assert (
        get_executed_plan(decontamination.find_leaks(docs, items)).count("Arrow") == 1
    )
    report_plan = get_executed_plan(
        decontamination.build_contamination_report(docs, items)
    )
    assert (
        report_plan.count("Scan"),
        report_plan.count("leaks("),
        report_plan.count("Exchange"),
    ) == (1, 1, 0)


def test_report_selects_highest_coverage_item_and_breaks_ties_by_lowest_id(spark, plan):
    texts = {1: "a b c d e f x y", 2: "g h i j", 3: "a b c d", 4: "u v w x"}
    docs = make_documents_df(spark, [(1, "a b c d e f g h i j"), (2, "c d e f")])
    report = decontamination.build_contamination_report(
        docs, make_benchmark_df(spark, [*texts.items()]), **plan
    )
    assert_rows(report, [(1, True, 3, 2, 1.0), (2, True, 1, 1, 0.5)])
