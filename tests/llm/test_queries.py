"""Test the queries with production settings against the reference implementations in other test modules."""

import hashlib
import math
import re
import zlib
from itertools import accumulate

import pytest

from coursetally.llm import queries, sql
from coursetally.llm.tokens import Vocabulary
from tests.llm import (
    test_packing,
    test_pii,
    test_repeats,
    test_search,
    test_simhash,
    test_warc,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_folder,
    run_sql,
    parametrize_sql_cases,
)


@pytest.fixture(scope="module")
def sample():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def rows(sample):
    return run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", sample)[1]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_schema_and_rows(df, schema, expected):
    assert ", ".join(map(" ".join, df.dtypes)) == schema
    assert_rows(df, expected)


@parametrize_sql_cases(
    (queries.nearest_vectors, sql.NEAREST_VECTORS),
    (queries.repeated_passages, sql.REPEATED_PASSAGES),
    (queries.archived_pages, sql.ARCHIVED_PAGES),
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    assert_matches_sql(query(spark, sample), statement, sample)


def test_nearest_vectors(spark, sample):
    embeddings = run_sql("SELECT vec_id, embedding FROM embeddings", sample)[1]
    vectors = [
        (vec_id, [math.floor(64 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = test_search.brute_force_top_k(
        vectors, [row for row in vectors if row[0] % 20 == 0], 20
    )
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    assert_schema_and_rows(queries.nearest_vectors(spark, sample), schema, expected)


def test_near_duplicate_groups(spark, sample, rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in test_simhash.expected_groups(rows)
    ]
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert_schema_and_rows(
        queries.near_duplicate_groups(spark, sample), schema, expected
    )


def test_packed_pieces(spark, sample, rows):
    pieces = test_packing.expected_pieces(
        rows, Vocabulary.from_file("word_bpe_49k.json"), 2048
    )
    packed_df = queries.packed_pieces(spark, sample)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_schema_and_rows(packed_df.drop("sequence_id", "offset"), schema, expected)
    assert packed_df.dtypes[5:] == [("sequence_id", "bigint"), ("offset", "bigint")]
    assert (
        test_packing.count_sequences(packed_df.collect(), 2048)
        <= 1.005 * sum(row[3] for row in pieces) / 2048
    )


def test_document_licences(spark, sample, rows):
    licence_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "rights reserved": "LicenseRef-Proprietary",
        "MIT License": "MIT",
    }
    expected = [
        (
            i,
            ",".join(
                licence
                for phrase, licence in licence_by_phrase.items()
                if phrase in text
            ),
        )
        for i, text in rows
    ]
    assert_rows(
        queries.document_licences(spark, sample).select("doc_id", "licences"), expected
    )


def test_repeated_passages(spark, sample, rows):
    expected = [
        (*row[:3], sha256(row[4]))
        for row in test_repeats.reference_remove_repeats(rows, 35)
    ]
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    assert_schema_and_rows(queries.repeated_passages(spark, sample), schema, expected)


def test_quality_scores(spark, sample, rows):
    scores_df = queries.quality_scores(spark, sample)
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", sample)[1])
    assert [dtype for _, dtype in scores_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    scored_rows = scores_df.collect()
    assert_rows(
        [row[:2] for row in scored_rows],
        [(i, zlib.crc32(b"%d" % i) % 5 == 0) for i, _ in rows],
    )
    is_correct = [
        row["predicted"] == labels[row[0]]
        for row in scored_rows
        if row["held_out"] and row[0] in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_archived_pages(spark, sample):
    expected = test_warc.expected_records(
        run_sql("SELECT page_id, url, html FROM pages", sample)[1]
    )
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    assert_schema_and_rows(queries.archived_pages(spark, sample), schema, expected)


def test_personal_data(spark, sample, rows):
    """Every card and phone number in the sample is detected, including those the basic rules miss."""

    def format_spans(spans):
        return ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )

    patterns = {"card": r"\b\d{16}\b", "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}"}
    expected = []
    for doc_id, text in rows:
        spans = test_pii.reference_spans(text)
        missed_spans = [
            (f"listed_{kind}", *match.span())
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text)
            if (kind, *match.span()) not in spans
            and (
                kind == "phone"
                or test_pii.is_luhn_valid(test_pii.extract_digits(match[0]))
            )
        ]
        counts = [
            sum(span[0] == kind for span in spans) for kind in test_pii.REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(format_spans(spans)),
                format_spans(spans + missed_spans),
            )
        )
    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    assert_schema_and_rows(
        queries.personal_data(spark, sample),
        f"{schema}, base_sha256 string, spans string",
        expected,
    )


def test_stored_tokens(spark, sample, rows):
    tokenized_docs = test_packing.expected_pieces(
        rows, Vocabulary.from_file("byte_bpe_50k.json"), 1 << 20
    )
    start_offsets = accumulate((row[3] for row in tokenized_docs), initial=0)
    expected = [
        (row[0], start, row[3], zlib.crc32(row[4]))
        for row, start in zip(tokenized_docs, start_offsets)
    ]
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    assert_schema_and_rows(queries.stored_tokens(spark, sample), schema, expected)


def test_benchmark_leaks(spark, sample, rows):
    items = [text for (text,) in run_sql("SELECT text FROM benchmark", sample)[1]]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert_rows(
        queries.benchmark_leaks(spark, sample).select("doc_id", "contaminated"),
        expected,
    )
