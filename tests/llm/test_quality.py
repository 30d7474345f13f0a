from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursetally.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    generate_words,
)

SMALL_MODEL_SETTINGS = quality.QualityModelConfig(bucket_bits=14, min_steps=1500)


def make_document_text(doc_id):
    """Generate synthetic document text, which is low quality for every fourth ID."""
    if doc_id % 4:
        return generate_text(doc_id, 20 + doc_id % 90)
    if doc_id % 3:
        return (" >> ", "?! ")[doc_id % 3 - 1].join(generate_words(doc_id, 40))
    return " ".join(sorted(generate_words(doc_id, 12) * 6))


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 0), (300, None), (301, 7), (777, 1), (0, 1), (9001, 0)]
    return quality.train(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        labels(spark, LABELS + edge_case_labels),
        SMALL_MODEL_SETTINGS,
    )


def test_filters_held_out_documents_by_quality(spark, model):
    docs = make_documents_df(spark, ROWS[200:])
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row["doc_id"] for row in filtered_df.collect()) == [
        i for i in range(200, 400) if i % 4
    ]


def test_scores_are_deterministic_and_use_full_text(spark, model):
    text_with_junk_suffix = generate_text(1, 50_000) + make_document_text(0) * 5000
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, text_with_junk_suffix), (2, generate_text(9008))]
    )
    scored_rows = docs.select("text", model.score(spark, F.col("text"))).collect()
    scores = dict(scored_rows)
    assert all(0 <= score == scores[text] <= 1 for text, score in scored_rows)
    assert scores[None] == scores[""]
    assert scores[text_with_junk_suffix] < 0.3 < scores[generate_text(9007, 60_000)]


def test_training_respects_size_limits_and_ignores_row_order_and_duplicates(spark):
    config = replace(
        SMALL_MODEL_SETTINGS, max_examples=50, max_bytes=12_000, min_steps=0
    )
    baseline_model = quality.train(
        make_documents_df(spark, ROWS), labels(spark, LABELS), config
    )
    retrained_model = quality.train(
        make_documents_df(spark, ROWS[::-1] * 2, 5), labels(spark, LABELS * 2), config
    )
    assert baseline_model.output.any() and np.array_equal(
        baseline_model.embeddings, retrained_model.embeddings
    )
    examples = quality.sample_training_data(
        make_documents_df(spark, ROWS), labels(spark, LABELS), config
    )
    assert 11_000 < sum(len(text) for text, _ in examples) <= 12_000


def test_training_is_stable_on_short_texts_with_conflicting_labels(spark):
    docs = make_documents_df(spark, [(i, ["", "a", "b c"][i % 3]) for i in range(60)])
    noisy_model = quality.train(
        docs, labels(spark, [(i, i % 2) for i in range(60)]), SMALL_MODEL_SETTINGS
    )
    assert all(
        0.2 < row[0] < 0.8
        for row in docs.select(noisy_model.score(spark, F.col("text"))).collect()
    )


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = quality.train(
        make_documents_df(spark, []), labels(spark, LABELS), SMALL_MODEL_SETTINGS
    )
    assert (
        make_documents_df(spark, ROWS[:1])
        .select(untrained_model.score(spark, F.col("text")))
        .first()[0]
        == 0.5
    )
    assert (
        quality.filter_by_quality(
            make_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
