"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search" (2018): split two
bit strings into a ring of m segments. If their Hamming distance is at most t, there is a start
position from which every chain of l consecutive segments differs in at most l * t / m bits.

The head of such a chain must match exactly, so it serves as a shuffle key. Within a bucket, longer
chains prune candidate pairs before the full Hamming distance check. Oversized buckets are split
recursively before any comparison, treating their remaining bits as a smaller ring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetally.llm.documents import document_key, deduplicate_and_exclude
from coursetally.llm.tasks import (
    Batches,
    map_batches,
    add_library_to_worker_path,
    align_batches_to_groups,
)
from coursetally.llm.words import iter_word_batches
from coursetally.operators.evaluation import materialize
from coursetally.operators.graph import connected_components
from coursetally.operators.joins import null_safe_join

_HASH_SEED = 42


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles in batches. A non-blank text with fewer than `length` words is one shingle."""
    words, has_full_shingle = [], False
    for word_batch in iter_word_batches(text.lower()):
        words = words[max(len(words) - length + 1, 0) :] + word_batch
        has_full_shingle |= len(words) >= length
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: the bitwise majority of its word shingles' XXH64 hashes.

    Tied bits are zero. Only ASCII letters are lowercased, and words are split on ASCII whitespace.
    Null or blank text has a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


@dataclass(frozen=True)
class _Ring:
    """The low `width` bits of an integer viewed as a ring of segments. The head spans two segments."""

    width: int
    max_distance: int

    @property
    def n_segments(self) -> int:
        return 2 * self.max_distance + 1

    def bits_in(self, n_segments: int) -> int:
        """Return the minimum number of bits in any `n_segments` consecutive segments."""
        return min(n_segments * self.width // self.n_segments, self.width)

    def without_head(self) -> "_Ring":
        return _Ring(self.width - self.bits_in(2), self.max_distance)

    def chain_budgets(self) -> list[tuple[int, int]]:
        """Return (bit mask, distance threshold) for chains longer than the head but shorter than the ring."""
        return [
            (
                (1 << self.bits_in(length)) - 1,
                length * self.max_distance // self.n_segments,
            )
            for length in range(3, self.n_segments)
        ]

    def split(self, members: DataFrame) -> DataFrame:
        """Assign each member to one bucket per start position, rotating its `bits` to that position."""
        bits = F.col("bits")
        ring_mask = (1 << self.width) - 1 if self.width < 64 else -1
        rotations = [
            (
                F.shiftrightunsigned(bits, shift).bitwiseOR(
                    F.shiftleft(bits, self.width - shift)
                )
                if shift
                else bits
            )
            for shift in sorted({*map(self.bits_in, range(self.n_segments))})
        ]
        rotated = members.select(
            "fingerprint",
            "bucket",
            F.posexplode(F.array(*rotations)).alias("start", "bits"),
        )
        head = bits.bitwiseAND(
            ring_mask if self.bits_in(2) == 64 else (1 << self.bits_in(2)) - 1
        )
        bucket = F.xxhash64("bucket", "start", head)
        return rotated.select(
            "fingerprint",
            bucket.alias("bucket"),
            bits.bitwiseAND(ring_mask).alias("bits"),
        )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each (left, right) pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _link_within_buckets(members: DataFrame, ring: _Ring) -> DataFrame:
    """Return edges (`a`, `b`) connecting near-duplicate fingerprints in each bucket, at most one per member."""

    def find_edges(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "bucket"):
            buckets, bits, hashes = (
                batch[name].to_numpy().view(np.uint64) for name in batch.schema.names
            )
            roots = np.arange(len(hashes))
            left = np.arange(len(hashes))
            gap = 0
            while len(left):
                gap += 1
                left = left[left + gap < len(hashes)]
                candidates = left = left[buckets[left] == buckets[left + gap]]
                for mask, threshold in ring.chain_budgets():
                    candidates = candidates[
                        np.bitwise_count(
                            (bits[candidates] ^ bits[candidates + gap]) & mask
                        )
                        <= threshold
                    ]
                matches = candidates[
                    np.bitwise_count(hashes[candidates] ^ hashes[candidates + gap])
                    <= ring.max_distance
                ]
                _union_trees(roots, matches, matches + gap)
            linked = np.flatnonzero(hashes[roots] != hashes)
            signed_hashes = hashes.view(np.int64)
            yield pa.record_batch(
                {"a": signed_hashes[roots[linked]], "b": signed_hashes[linked]}
            )

    partitioned = members.select("bucket", "bits", "fingerprint").repartition("bucket")
    return map_batches(
        partitioned.sortWithinPartitions("bucket"), find_edges, "a long, b long"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) whose connected components are the groups of near-duplicate fingerprints.

    Two fingerprints are connected if and only if a path of fingerprints joins them in steps of at most
    `max_distance` bits. `bucket_size` only controls when a bucket is split again; it does not affect recall.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    members = distinct.withColumns({"bucket": F.lit(0), "bits": F.col("fingerprint")})
    ring, edges = _Ring(64, max_distance), []
    while True:
        members = ring.split(members)
        next_ring = ring.without_head()
        if 1 << next_ring.width <= bucket_size or not next_ring.bits_in(2):
            break
        bucket_counts = members.groupBy("bucket").count()
        oversized = materialize(
            bucket_counts.filter(F.col("count") > bucket_size).drop("count")
        )
        if oversized.isEmpty():
            break
        edges.append(
            _link_within_buckets(
                null_safe_join(members, oversized, ["bucket"], "left_anti"), ring
            )
        )
        members = null_safe_join(members, oversized, ["bucket"], "left_semi")
        members = materialize(
            members.withColumn("bits", F.shiftrightunsigned("bits", ring.bits_in(2)))
        )
        ring = next_ring
    return reduce(
        DataFrame.union, edges, _link_within_buckets(members, ring)
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are connected components of fingerprints within Hamming distance `max_distance`. Identical
    fingerprints are deduplicated before the search. All null and empty texts form one group.
    `is_duplicate` flags all but the document with the smallest id; a hash of the text breaks the tie
    if that id is shared or all ids are null. `component_id` is null only if no member has an id.
    """
    add_library_to_worker_path(docs.sparkSession)
    fingerprinted = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            document_key().alias("document_key"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        link_fingerprints(fingerprinted, max_distance, bucket_size)
    )
    components = components.select(F.col("node").alias("fingerprint"), "component")
    labelled = null_safe_join(fingerprinted, components, ["fingerprint"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_docs = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "document_key")).alias(
            "first"
        )
    )
    return null_safe_join(labelled, canonical_docs, ["component"]).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("document_key") != F.col("first.document_key")).alias("is_duplicate"),
        "document_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return deduplicate_and_exclude(docs, groups.filter("is_duplicate"))
