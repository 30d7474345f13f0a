"""Detect benchmark contamination in a corpus, even when passages have been reordered.

Documents and benchmark items are joined on seeds: hashed n-grams of `min_match` tokens. Pairs that
share enough seeds are compared with greedy string tiling, and count as leaks when the tiles cover
enough of the item. Tokens are lowercased alphanumeric sequences or single Chinese and Japanese
characters, so matching is insensitive to case, punctuation and line breaks.

A benchmark below the size threshold is broadcast, so the corpus is scanned once without a shuffle.
Larger benchmarks use shuffle joins and produce the same result.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from coursetally.llm.documents import (
    document_key,
    select_id_and_text,
    sanitized_text,
    exclude_documents,
)
from coursetally.llm.tasks import (
    Batches,
    among,
    split_batches_by_size,
    map_batches,
    lengths_to_offsets,
    add_library_to_worker_path,
)
from coursetally.llm.tiling import greedy_tiles
from coursetally.llm.words import Words, rolling_hashes
from coursetally.operators.evaluation import materialize
from coursetally.operators.joins import null_safe_join

MIN_MATCH, MIN_COVERAGE = 4, 0.5
MAX_BROADCAST_BYTES = 8 << 20

_SEPARATORS = bytes(
    value
    for value in range(128)
    if chr(value) not in string.ascii_lowercase + string.digits
)
_MAX_BATCH_TEXT_BYTES = 1 << 20
_TILES_TYPE = pa.list_(
    pa.struct(
        {"item_start": pa.int64(), "text_start": pa.int64(), "length": pa.int64()}
    )
)
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "coverage": pa.float64(), "tiles": _TILES_TYPE})
)


def _tokens(texts: pa.Array) -> Words:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return Words.split(texts, _SEPARATORS)


def _with_seed_hashes(df: DataFrame, key_col: str, min_match: int) -> DataFrame:
    """Return the string column `key_col` and `seeds`, the hashes of each text's `min_match`-token n-grams."""

    def hash_ngrams(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
            words = _tokens(batch["text"])
            starts = words.window_starts(min_match)
            seeds = rolling_hashes(words.hashes(), min_match)[starts].view(np.int64)
            offsets = np.searchsorted(starts, words.firsts)
            yield pa.record_batch(
                {
                    key_col: batch[key_col],
                    "seeds": pa.ListArray.from_arrays(offsets, seeds),
                }
            )

    return map_batches(
        df.select(key_col, "text"), hash_ngrams, f"{key_col} string, seeds array<long>"
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from `seed` to item, with `n_tokens` and `held`, the token count in pruned seeds.

    A phrase common to many items would pair a document with all of them. Each item's most frequent
    seeds are pruned as long as they alone cannot reach `min_coverage`, so no leaks are missed.
    """
    seeds = _with_seed_hashes(items, "item_key", min_match).select(
        "item_key",
        (F.size("seeds") + min_match - 1).alias("n_tokens"),
        F.posexplode("seeds").alias("place", "seed"),
    )
    seeds = materialize(seeds)
    seed_stats = null_safe_join(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("share")), ["seed"]
    )

    # Each seed accounts for its first token; the last seed also accounts for the trailing tokens.
    item_window = Window.partitionBy("item_key")
    token_frequency = F.max("share").over(
        item_window.orderBy("place").rowsBetween(1 - min_match, 0)
    )
    weight = F.when(
        F.col("place") == F.col("n_tokens") - min_match, min_match
    ).otherwise(1)
    cumulative_tokens = F.sum(weight).over(item_window.orderBy(F.desc("token_share")))
    is_prunable = F.col("through") / F.col("n_tokens") < min_coverage
    pruning_cols = {
        "limit": F.max(F.when(~is_prunable, F.col("token_share"))).over(item_window),
        "held": F.max(F.when(is_prunable, F.col("through")).otherwise(0)).over(
            item_window
        ),
    }
    seed_stats = seed_stats.withColumn("token_share", token_frequency).withColumn(
        "through", cumulative_tokens
    )
    indexed_seeds = seed_stats.withColumns(pruning_cols).where(
        F.col("share") <= F.col("limit")
    )
    return indexed_seeds.groupBy("item_key", "n_tokens", "held", "seed").agg(
        F.count("*").alias("uses")
    )


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    """Replace `text` and `item_text` with the `tiles` found by greedy string tiling."""
    passthrough_df = pairs.drop("text", "item_text")
    passthrough_cols = passthrough_df.columns

    def hash_tokens(texts: pa.Array) -> list[np.ndarray]:
        words = _tokens(texts)
        return np.split(words.hashes(), words.firsts[1:-1])

    def tile_batches(batches: Batches) -> Batches:
        batches = split_batches_by_size(batches, "item_text", _MAX_BATCH_TEXT_BYTES)
        for batch in split_batches_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
            token_pairs = zip(
                hash_tokens(batch["item_text"]), hash_tokens(batch["text"])
            )
            tiles = [
                greedy_tiles(item_tokens, doc_tokens, min_match)
                for item_tokens, doc_tokens in token_pairs
            ]
            yield batch.select(passthrough_cols).append_column(
                "tiles", pa.array(tiles, _TILES_TYPE)
            )

    return map_batches(
        pairs,
        tile_batches,
        to_arrow_schema(passthrough_df.schema).append(pa.field("tiles", _TILES_TYPE)),
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).select(
        "doc_id", document_key().alias("document_key"), "text"
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Deduplicated benchmark `items` (`item_id`, `item_key`, `text`) and their materialized seed `index`."""

    items: DataFrame
    index: DataFrame
    min_match: int
    min_coverage: float
    fits_broadcast: bool

    @classmethod
    def of(
        cls,
        benchmark: DataFrame,
        min_match: int,
        min_coverage: float,
        max_broadcast_bytes: int,
    ) -> Self:
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1.")
        items = _select_keyed_texts(
            benchmark.select(F.col("item_id").alias("doc_id"), "text")
        ).distinct()
        items = materialize(items.toDF("item_id", "item_key", "text"))
        (size_bytes,) = items.agg(
            F.sum(F.octet_length("text") + F.length("item_key"))
        ).first()
        index = materialize(_build_seed_index(items, min_match, min_coverage))
        return cls(
            items,
            index,
            min_match,
            min_coverage,
            fits_broadcast=(size_bytes or 0) < max_broadcast_bytes,
        )

    def leaks_by_shuffle(self, docs: DataFrame) -> DataFrame:
        docs = _select_keyed_texts(docs)
        max_covered_tokens = F.col("uses") * self.min_match + F.col("held")
        candidates = (
            _with_seed_hashes(docs, "document_key", self.min_match)
            .select("document_key", F.explode("seeds").alias("seed"))
            .join(self.index, "seed")
            .groupBy("document_key", "item_key", "n_tokens", "held")
            .agg(F.sum("uses").alias("uses"))
            .where(max_covered_tokens / F.col("n_tokens") >= self.min_coverage)
        )
        pairs = (
            null_safe_join(
                candidates,
                self.items.withColumnRenamed("text", "item_text"),
                ["item_key"],
            )
            .join(docs, "document_key")
            .select(
                "doc_id", "document_key", "item_id", "n_tokens", "text", "item_text"
            )
        )
        n_covered = F.aggregate(
            "tiles.length", F.lit(0).cast("long"), lambda total, length: total + length
        )
        coverage = (n_covered / F.col("n_tokens")).alias("coverage")
        leaks = _compute_tiles(pairs, self.min_match).select(
            "doc_id", "document_key", "item_id", coverage, "tiles"
        )
        return leaks.where(F.col("coverage") >= self.min_coverage)

    def leaks_by_broadcast(self, text: Column) -> Column:
        """Return an array column of each text's leaks, matched against the broadcast benchmark."""
        spark = self.items.sparkSession
        index = self.index.toArrow()
        items = self.items.toArrow()
        add_library_to_worker_path(spark)
        matcher = spark.sparkContext.broadcast(
            _BenchmarkMatcher(index, items, self.min_match, self.min_coverage)
        )

        @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
        def detect_leaks(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_size(
                [pa.record_batch({"text": texts})], "text", _MAX_BATCH_TEXT_BYTES
            )
            return pa.array(
                [
                    leaks
                    for batch in batches
                    for leaks in matcher.value.leaks(batch["text"])
                ],
                _LEAKS_TYPE,
            )

        return detect_leaks(text)


class _BenchmarkMatcher:
    """In-memory matcher that holds a small benchmark and its seed index as arrays."""

    def __init__(
        self, index: pa.Table, items: pa.Table, min_match: int, min_coverage: float
    ):
        self._min_match = min_match
        self._min_coverage = min_coverage
        words = _tokens(items["text"])
        index = index.sort_by("seed")
        self._ids = items["item_id"].to_pylist()
        self._tokens = words.hashes()
        self._firsts = words.firsts
        self._seeds = index["seed"].to_numpy()
        self._uses = index["uses"].to_numpy()
        self._owners = pc.index_in(
            index["item_key"], items["item_key"].combine_chunks()
        ).to_numpy()
        self._sizes = np.diff(words.firsts)
        self._held = np.zeros(len(items), np.int64)
        self._held[self._owners] = index["held"].to_numpy()

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = _tokens(texts)
        leaks_by_doc = [[] for _ in range(len(texts))]
        hashes = words.hashes()
        starts = words.window_starts(self._min_match)
        seeds = rolling_hashes(hashes, self._min_match)[starts].view(np.int64)
        hits = np.flatnonzero(among(seeds, self._seeds))
        hit_offsets = np.searchsorted(starts[hits], words.firsts)
        for doc_idx in np.flatnonzero(np.diff(hit_offsets)):
            doc_tokens = hashes[words.firsts[doc_idx] : words.firsts[doc_idx + 1]]
            for item_idx in self._candidates(
                np.unique(seeds[hits[hit_offsets[doc_idx] : hit_offsets[doc_idx + 1]]])
            ):
                item_tokens = self._tokens[
                    self._firsts[item_idx] : self._firsts[item_idx + 1]
                ]
                tiles = greedy_tiles(item_tokens, doc_tokens, self._min_match)
                coverage = sum(tile.length for tile in tiles) / self._sizes[item_idx]
                if coverage >= self._min_coverage:
                    leaks_by_doc[doc_idx].append((self._ids[item_idx], coverage, tiles))
        return leaks_by_doc

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items that could reach the coverage threshold given these seeds."""
        starts, ends = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        offsets = lengths_to_offsets(ends - starts)
        postings = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(
            offsets[-1]
        )
        item_indices, inverse = np.unique(self._owners[postings], return_inverse=True)
        max_covered_tokens = (
            np.bincount(inverse, self._uses[postings]) * self._min_match
            + self._held[item_indices]
        )
        return item_indices[
            max_covered_tokens / self._sizes[item_indices] >= self._min_coverage
        ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find document and benchmark item pairs whose tiles cover at least `min_coverage` of the item.

    `benchmark` has the columns `item_id` and `text`. Returns `doc_id`, `document_key`, `item_id`,
    `coverage` (the fraction of item tokens matched) and `tiles` (measured in tokens). Duplicate rows
    in either input count once. Items with fewer than `min_match` tokens, including those with null
    text, never match. The benchmark's size affects only the join strategy.
    """
    benchmark_index = _BenchmarkIndex.of(
        benchmark, min_match, min_coverage, max_broadcast_bytes
    )
    if not benchmark_index.fits_broadcast:
        return benchmark_index.leaks_by_shuffle(docs).distinct()
    docs_with_leaks = _select_keyed_texts(docs).withColumn(
        "leaks", benchmark_index.leaks_by_broadcast(F.col("text"))
    )
    # Plain `inline` would add a filter on the array, evaluating the UDF twice.
    leaks = docs_with_leaks.select("doc_id", "document_key", F.inline_outer("leaks"))
    return leaks.dropna(subset="coverage").distinct()


def _leak_sort_key(leak: Column) -> Column:
    return F.struct(
        (-leak["coverage"]).alias("negated_coverage"), leak["item_id"].alias("item_id")
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count `n_items` and top `find_leaks` match.

    The top match is the `item_id` with the highest `coverage`, with ties broken by the smallest ID.
    Uncontaminated documents have a null `item_id` and a `coverage` of 0.
    """
    benchmark_index = _BenchmarkIndex.of(
        benchmark, min_match, min_coverage, max_broadcast_bytes
    )
    if benchmark_index.fits_broadcast:
        docs_with_leaks = select_id_and_text(docs).withColumn(
            "leaks", benchmark_index.leaks_by_broadcast(F.col("text"))
        )
        n_items = F.size(F.array_distinct("leaks")).cast("long")
        top_match = F.array_min(F.transform("leaks", _leak_sort_key))
        report_df = docs_with_leaks.withColumns(
            {"n_items": n_items, "worst": top_match}
        )
    else:
        leaks = (
            benchmark_index.leaks_by_shuffle(docs).distinct().groupBy("document_key")
        )
        top_match = F.min(_leak_sort_key(F.struct("coverage", "item_id")))
        leaks = leaks.agg(F.count("*").alias("n_items"), top_match.alias("worst"))
        report_df = (
            _select_keyed_texts(docs)
            .join(leaks, "document_key", "left")
            .fillna(0, "n_items")
        )
    return report_df.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "worst.item_id",
        F.coalesce(-F.col("worst.negated_coverage"), F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all input columns."""
    benchmark_index = _BenchmarkIndex.of(
        benchmark, min_match, min_coverage, max_broadcast_bytes
    )
    if not benchmark_index.fits_broadcast:
        return exclude_documents(docs, benchmark_index.leaks_by_shuffle(docs))
    return docs.where(F.size(benchmark_index.leaks_by_broadcast(sanitized_text())) == 0)
