"""Pack documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999), with
the longest item fixed first as in Fleszar and Hindi (2002). Pieces of equal length are
interchangeable, so bins are planned from the length histogram, which has at most `capacity` rows
regardless of corpus size. Spark then assigns each piece to its slot.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.llm.documents import select_id_and_text
from coursetally.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
)
from coursetally.llm.tokens import Vocabulary
from coursetally.operators.evaluation import materialize
from coursetally.session import shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

# Identical pieces form a hot key if they exceed 1 / divisor of all rows, which bounds the number of hot keys.
_HOT_KEY_DIVISOR = 10_000


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split those longer than `capacity` into full pieces and a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian unsigned 32-bit). Null or empty text produces one piece containing the end token id.
    Duplicate input rows produce duplicate pieces.
    """

    def split_batches(batches: Batches) -> Batches:
        for doc_ids, token_ids, offsets in vocabulary.encode(batches):
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece_indices = (
                np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
            )
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Return the item counts per length whose total is closest to `target` without exceeding it.

    Bit s of `reachable` is set if some subset of items sums to s. Long items are tried first and the
    search stops at an exact fit, which saves the short items for later bins.
    """
    reachable, target_mask = 1, (2 << target) - 1
    steps = []
    for length in sorted(
        (length for length in available if length <= target), reverse=True
    ):
        remaining = min(available[length], target // length)
        count = 1
        while remaining and not reachable >> target:
            steps.append((length, count, reachable))
            reachable |= (reachable << length * count) & target_mask
            remaining -= count
            count = min(2 * count, remaining)
        if reachable >> target:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (item counts per length) and the number of consecutive bins using it."""
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        pattern = solve_subset_sum(available, capacity - longest)
        available[longest] += 1
        pattern[longest] += 1

        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= count * n_bins
            if not available[length]:
                del available[length]
        yield pattern, n_bins


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping rank ranges to sequences and offsets, with one row per pattern and length."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * n_bins,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += count * n_bins
            offset += length * count
        sequence_id += n_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _with_hot_key_salt(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Add a `crowd` column holding the row hash (`ticket`) for hot keys and null otherwise."""
    hot_keys = (
        pieces.groupBy("ticket")
        .count()
        .filter(F.col("count") > n_pieces // _HOT_KEY_DIVISOR + 1)
    )
    is_hot_key = F.col("ticket").isin([row["ticket"] for row in hot_keys.collect()])
    return pieces.withColumn("crowd", F.when(is_hot_key, F.col("ticket")))


def _with_rank(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each `length`, ordered by hot key (`crowd`) and row hash (`ticket`).

    Many pieces are full-length, so partitioning by length would cause skew. Instead, each task gets
    one hash range (`stripe`), plus an offset row per length that counts the pieces in earlier ranges.
    Pieces sharing a hot key are interchangeable, so they are salted by `serial` across all partitions.
    """
    n_partitions = shuffle_partitions(pieces.sparkSession)
    group_cols = ["stripe", "length", "crowd"]
    partition_hash = F.when(F.col("crowd").isNull(), F.col("ticket")).otherwise(
        F.xxhash64("serial")
    )
    high_bits = F.shiftright(partition_hash, 32) + 2**31
    bucketed = pieces.withColumn(
        "stripe", F.shiftright(high_bits * n_partitions, 32).cast("int")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("crowd", "stripe")
    ) - F.col("count")
    offset_rows = (
        bucketed.groupBy(group_cols)
        .count()
        .select(*group_cols, rank_offset.alias("before"))
    )
    offset_first_window = Window.partitionBy(group_cols).orderBy(
        F.asc_nulls_first("ticket")
    )
    cumulative_window = offset_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(n_partitions, F.col("stripe"))
        .withColumn(
            "rank", F.sum(F.coalesce("before", F.lit(1))).over(cumulative_window) - 1
        )
        .filter(F.col("before").isNull())
    )


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows into sequences, assigning each a `sequence_id` and an `offset` within it.

    Raises ValueError unless every `length` is between 1 and `capacity`. Existing `sequence_id` and
    `offset` columns are replaced, and all other columns are preserved. The result does not depend
    on row order or partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        pieces[index]
        for index, (_, dtype) in enumerate(pieces.dtypes)
        if "map<" not in dtype
    ]
    key_cols = F.xxhash64(*hashable_cols).alias(
        "ticket"
    ), F.monotonically_increasing_id().alias("serial")
    materialized = materialize(
        pieces.select(F.struct("*").alias("row"), "length", *key_cols)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    # Each pattern is reused until it runs short of one length, so `capacity` bounds the number of patterns.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _with_rank(_with_hot_key_salt(materialized, sum(histogram.values())))
        .join(slots, "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, "per_sequence")
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + relative_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Return the rows of `tokenize_and_split`, including token ids, with `sequence_id` and `offset` added."""
    return assign_sequences(tokenize_and_split(docs, vocabulary, capacity), capacity)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the `doc_ids` and `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
