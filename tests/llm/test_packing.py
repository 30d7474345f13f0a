from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursetally.llm import packing
from coursetally.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_tokens import reference_encode
from tests.support import assert_rows


def expected_pieces(rows, vocabulary, capacity):
    all_ids = reference_encode(
        Tokenizer.from_str(vocabulary.definition), [text for _, text in rows]
    )
    return [
        (
            doc_id,
            piece_index,
            piece_index * capacity,
            len(piece),
            np.array(piece, "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(rows, all_ids)
        for piece_index, piece in enumerate(batched(ids, capacity))
    ]


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=14), st.integers(0, 70))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    subset = packing.solve_subset_sum(Counter(lengths), capacity)
    assert subset <= Counter(lengths) and sum(subset.elements()) == max(reachable_sums)


def test_minimum_slack_beats_best_fit_at_scale():
    # Best-fit decreasing pairs 5 with 4, and then needs three bins where two would suffice.
    histogram = {5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}
    assert sum(n_bins for _, n_bins in packing.plan_bins(histogram, 10)) == 2 * 10**9


def test_splits_packs_and_assembles_documents(spark, spread_out):
    vocabulary = Vocabulary.from_file("word_bpe_49k.json")
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(i, i % 70)) for i in range(300))]
    packed_df = packing.pack_documents(
        make_documents_df(spark, rows), vocabulary, capacity=128
    )
    actual = packed_df.collect()
    expected = expected_pieces(rows, vocabulary, 128)
    assert_rows([row[:5] for row in actual], expected)
    assert count_sequences(actual, 128) <= sum(piece[3] for piece in expected) / 128 + 3

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in actual
    )


def test_sequence_assignment_is_independent_of_partitioning(spark, configure):
    pieces = spark.range(500).select(
        "id", (F.col("id") % 7 + 1).alias("length"), F.lit(3).alias("offset")
    )
    baseline = packing.assign_sequences(pieces, 16).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows(packing.assign_sequences(pieces.repartition(5), 16), baseline)


def test_duplicate_pieces_do_not_cause_partition_skew(spark, configure):
    pieces = spark.range(900).select(
        F.when(F.col("id") >= 600, F.col("id")).alias("id")
    )
    pieces = pieces.withColumn("length", F.coalesce(F.col("id") % 7 + 1, F.lit(4)))
    packed_rows = (
        packing.assign_sequences(pieces, 16)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row["task"] for row in packed_rows).values()) < 200
    assert_rows([row[:2] for row in packed_rows], pieces)
    assert (
        count_sequences(packed_rows, 16)
        <= sum(row["length"] for row in packed_rows) / 16 + 1
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows(
        packing.assign_sequences(pieces.repartition(5), 16),
        [row[:-1] for row in packed_rows],
    )


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        packing.assign_sequences(
            spark.range(1).select(F.lit(length).cast("long").alias("length")), 16
        )


def test_empty_input(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), Vocabulary.from_file("word_bpe_49k.json")
    ).isEmpty()
