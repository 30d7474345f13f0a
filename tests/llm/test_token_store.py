from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursetally.llm import grammar, token_store
from coursetally.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_tokens import reference_encode
from tests.support import assert_rows

TOKEN_RUNS_STRATEGY = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), max_size=4), st.integers(1, 20)
    )
)


@settings(max_examples=300, deadline=None, database=None)
@given(TOKEN_RUNS_STRATEGY, st.integers(0, 90), st.integers(0, 90))
def test_grammar_decodes_any_range_and_replaces_frequent_pairs(runs, start, end):
    tokens = [token for run, n_repeats in runs for token in run * n_repeats]
    compressed = grammar.compress(np.array(tokens, "<u4"))
    assert compressed.decode().tolist() == tokens
    assert compressed.decode(start, end).tolist() == tokens[start:end]
    pair_counts = Counter(
        pair for pair in pairwise(compressed.symbols) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < grammar.MIN_PAIR_FREQUENCY


def test_repeats_compress_into_nested_rules():
    passage = np.random.default_rng(0).permutation(500)
    compressed = grammar.compress(
        np.concatenate([np.tile(passage, 64), np.zeros(100_000, int)])
    )
    assert len(compressed.symbols) < 100 and len(compressed.rules) < 550
    assert compressed.expansion_lengths.max() > 10_000


def test_infrequent_pairs_adjacent_to_new_symbol_are_not_recounted(monkeypatch):
    monkeypatch.setattr(
        grammar, "_frequent", frequent_spy := Mock(wraps=grammar._frequent)
    )
    tokens = [
        token for unique_token in range(2, 1002) for token in (unique_token, 0, 1)
    ]
    compressed = grammar.compress(np.array(tokens, "<u4"))
    assert compressed.decode().tolist() == tokens and compressed.rules.tolist() == [
        [0, 1]
    ]
    assert (
        sum(len(call.args[0]) for call in frequent_spy.call_args_list)
        <= len(tokens) + 1000
    )


def test_round_trip_in_id_order_with_random_access(spark, space, spread_out):
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json")
    store_path = space.path("tokens")
    rows = [
        *EDGE_CASE_ROWS,
        *((i * 37 % 200, generate_text(i % 50, i)) for i in range(200)),
    ]
    token_store.write_tokens(
        make_documents_df(spark, rows), vocabulary, store_path, shard_tokens=5000
    )

    stored = sorted(
        token_store.read_documents(spark, store_path).collect(),
        key=lambda row: row["start"],
    )
    all_ids = reference_encode(
        Tokenizer.from_str(vocabulary.definition), [text for _, text in rows]
    )
    expected = [
        (row[0], len(ids), np.array(ids, "<u4").tobytes())
        for row, ids in zip(rows, all_ids)
    ]
    assert_rows(
        [(row["doc_id"], row["n_tokens"], row["ids"]) for row in stored], expected
    )
    assert [row["doc_id"] for row in stored] == sorted(
        (row[0] for row in rows), key=lambda i: (i is None, i)
    )
    assert [row["start"] for row in stored] == [
        0,
        *np.cumsum([row["n_tokens"] for row in stored])[:-1],
    ]

    stream = b"".join(row["ids"] for row in stored)
    n_tokens = len(stream) // 4
    ranges = [
        (0, 1),
        (-5, 7),
        (4990, 17_000),
        (n_tokens - 90_000, n_tokens - 80_000),
        (n_tokens - 3, n_tokens + 9),
    ]
    # These ranges request more data from some shards than fits in one read batch.
    ranges += [(start, start + 6000) for start in range(2000, 2700)]
    empty_ranges = [(5, 5), (9, 2), (n_tokens, n_tokens + 1), (None, 4)]
    result_df = token_store.read_ranges(
        spark.createDataFrame(ranges * 2 + empty_ranges, "start long, end long"),
        store_path,
    )
    assert_rows(
        result_df,
        [(start, end, stream[4 * max(start, 0) : 4 * end]) for start, end in ranges],
    )


def test_duplicate_rows_do_not_skew_partitions(spark, space):
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json")
    store_path = space.path("tokens")
    rows = [(None, "the same")] * 800 + [(1, "the first")]
    token_store.write_tokens(
        make_documents_df(spark, rows, partitions=8), vocabulary, store_path
    )

    partition_sizes_df = (
        spark.read.parquet(f"{store_path}/shards")
        .groupBy("part")
        .agg(F.sum(F.size("doc_ids")))
    )
    assert max(n_documents for _, n_documents in partition_sizes_df.collect()) < 300
    stored_df = token_store.read_documents(spark, store_path).select(
        "doc_id", "start", "n_tokens"
    )
    assert_rows(
        stored_df, [(1, 0, 3), *((None, 3 * position, 3) for position in range(1, 801))]
    )


def test_handles_empty_input(spark, space):
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json")
    token_store.write_tokens(
        make_documents_df(spark, []), vocabulary, space.path("none")
    )
    assert token_store.read_documents(spark, space.path("none")).collect() == []
    assert token_store.read_ranges(
        spark.sql("SELECT 0 AS start, 9 AS end"), space.path("none")
    ).isEmpty()
