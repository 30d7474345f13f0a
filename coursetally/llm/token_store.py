"""Random-access storage for a corpus as a single token id stream, in Re-Pair-compressed shards.

A store is a folder of two Parquet tables, so it works on any file system Spark can write to and
task retries leave no partial output:

- `shards` has one row per shard. It holds the grammar as packed little-endian integers of `width`
  bytes, and the id, offset and length of each document that starts in it. A `part` is the range of
  document ids written by one task; `offset`s are relative to the start of the part.
- `parts` holds the start offset of each part in the stream. It is written last.

Shards end on document boundaries. A document larger than the shard size spans several `grammars`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetally.llm.documents import select_id_and_text
from coursetally.llm.grammar import Grammar, compress
from coursetally.llm.tasks import Batches, to_binary_array, map_batches
from coursetally.llm.tokens import TOKEN_DTYPE, Vocabulary
from coursetally.operators.joins import null_safe_join
from coursetally.session import shuffle_partitions

_PACKED_FIELDS = ("rules", "expansion_lengths", "symbols")
_GRAMMAR_TYPE = pa.struct(
    {"width": pa.int64(), **dict.fromkeys(("alphabet", *_PACKED_FIELDS), pa.binary())}
)
_SHARD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "grammar_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "grammars": pa.list_(_GRAMMAR_TYPE),
    }
)

# Ranges are matched to shards by an equi-join on token blocks. This is log2 of the block size.
_LOOKUP_BLOCK_BITS = 18
# Target size of a bundle of ranges decoded together, and the fixed overhead per range, both in tokens.
_BUNDLE_TOKENS, _TOKENS_PER_RANGE = 1 << 20, 16


def _packed(grammar: Grammar) -> dict:
    max_value = max(
        len(grammar.alphabet) + len(grammar.rules),
        grammar.expansion_lengths.max(initial=0),
    )
    width = 2 if max_value < 1 << 16 else 4
    packed = {
        name: getattr(grammar, name).astype(f"<u{width}").tobytes()
        for name in _PACKED_FIELDS
    }
    return {
        "width": width,
        "alphabet": grammar.alphabet.astype(TOKEN_DTYPE).tobytes(),
        **packed,
    }


def _deserialize_grammar(stored: pa.StructScalar) -> Grammar:
    rules, expansion_lengths, symbols = (
        np.frombuffer(stored[name].as_buffer(), f"<u{stored['width'].as_py()}")
        for name in _PACKED_FIELDS
    )
    alphabet = np.frombuffer(stored["alphabet"].as_buffer(), TOKEN_DTYPE)
    return Grammar(alphabet, rules.reshape(-1, 2), expansion_lengths, symbols)


def _shard_bounds(offsets: np.ndarray, shard_tokens: int) -> Iterator[int]:
    """Yield the index of each shard's first document, followed by the total document count."""
    start = 0
    while start < len(offsets) - 1:
        yield start
        start = max(
            np.searchsorted(offsets, offsets[start] + shard_tokens, "right") - 1,
            start + 1,
        )
    yield start


def write_tokens(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shard_tokens: int = 1 << 18
) -> None:
    """Tokenize documents and write them to a new store in ascending `doc_id` order.

    Each document is followed by `end_id`, so null or empty text produces only that token. Null ids
    sort last. Rows with duplicate ids are all written, ordered by a hash of their text. Fails if
    `folder` already contains a store.
    """

    def build_shards(batches: Batches) -> Batches:
        tokens_written = 0
        for doc_ids, ids, offsets in vocabulary.encode(batches):
            for start, end in pairwise(_shard_bounds(offsets, shard_tokens)):
                tokens = ids[offsets[start] : offsets[end]]
                chunks = np.split(
                    tokens, range(shard_tokens, len(tokens), shard_tokens)
                )
                yield pa.record_batch(
                    {
                        "offset": [tokens_written],
                        "n_tokens": [len(tokens)],
                        "grammar_tokens": [shard_tokens],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, end - start], doc_ids[start:end]
                        ),
                        "doc_offsets": [offsets[start : end + 1] - offsets[start]],
                        "grammars": [[_packed(compress(chunk)) for chunk in chunks]],
                    },
                    schema=_SHARD_SCHEMA,
                )
                tokens_written += len(tokens)

    spark = docs.sparkSession
    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie"]
    # Duplicate rows are interchangeable, so they can be split across parts by input partition.
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(shuffle_partitions(spark), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_batches(
        select_id_and_text(sorted_docs), build_shards, _SHARD_SCHEMA
    ).withColumn("part", F.spark_partition_id())
    shards.write.option("parquet.block.size", 16 << 20).parquet(f"{folder}/shards")

    # The unpartitioned window is safe: there is one row per task, regardless of corpus size.
    parts = (
        spark.read.parquet(f"{folder}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards and add `shard_start`, each shard's global offset in the token stream."""
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    shards = spark.read.parquet(f"{folder}/shards").join(parts, "part")
    return shards.withColumn("shard_start", F.col("part_start") + F.col("offset"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (offset in the stream), `n_tokens` and `ids`.

    The token ids are little-endian unsigned 32-bit integers and include the trailing `end_id`.
    """

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_struct_array():
                tokens = np.concatenate(
                    [
                        _deserialize_grammar(grammar).decode()
                        for grammar in shard["grammars"]
                    ]
                )
                offsets = shard["doc_offsets"].values.to_numpy()
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_ids"].values,
                        "start": offsets[:-1] + shard["shard_start"].as_py(),
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(tokens, offsets),
                    }
                )

    shards = _read_shards(spark, folder).select(
        "shard_start", "doc_ids", "doc_offsets", "grammars"
    )
    return map_batches(
        shards, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _explode_by_block(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    block_bounds = (
        F.shiftright(offset, _LOOKUP_BLOCK_BITS)
        for offset in (F.col(start_col), F.col(end_col) - 1)
    )
    return df.filter(F.col(start_col) < F.col(end_col)).withColumn(
        "block", F.explode(F.sequence(*block_bounds))
    )


def _group_ranges_by_shard(ranges: DataFrame, shards: DataFrame) -> DataFrame:
    """Group distinct `ranges` by the shards they overlap. Hot shards get several rows to limit skew."""
    distinct_ranges = ranges.select(
        F.col("start").cast("long"), F.col("end").cast("long")
    ).distinct()
    extents = shards.selectExpr("shard_start", "shard_start + n_tokens AS shard_end")
    overlap_start = F.greatest("start", "shard_start")
    overlap_end = F.least("end", "shard_end")
    overlaps = (
        null_safe_join(
            _explode_by_block(distinct_ranges, "start", "end"),
            _explode_by_block(extents, "shard_start", "shard_end"),
            ["block"],
        )
        .filter(overlap_start < overlap_end)
        .filter(F.shiftright(overlap_start, _LOOKUP_BLOCK_BITS) == F.col("block"))
    )
    n_bundles = F.ceil(
        F.sum(overlap_end - overlap_start + _TOKENS_PER_RANGE) / _BUNDLE_TOKENS
    )
    bundle_counts = overlaps.groupBy("shard_start").agg(n_bundles.alias("n_bundles"))
    return (
        null_safe_join(overlaps, bundle_counts, ["shard_start"])
        .groupBy(
            "shard_start",
            F.pmod(F.xxhash64("start", "end"), "n_bundles").alias("bundle"),
        )
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )


def _decode_shard_ranges(bundle: pa.StructScalar) -> pa.RecordBatch:
    """Decode the portion of each range that falls within the bundle's shard."""
    grammars, (starts, ends) = [*map(_deserialize_grammar, bundle["grammars"])], bundle[
        "ranges"
    ].values.flatten()
    shard_start = bundle["shard_start"].as_py()
    chunk_size = bundle["grammar_tokens"].as_py()

    def decode_range(start: int, end: int) -> bytes:
        return b"".join(
            grammar.decode(max(start - chunk_start, 0), end - chunk_start).tobytes()
            for chunk_start, grammar in zip(
                range(shard_start, end, chunk_size), grammars
            )
            if chunk_start + chunk_size > start
        )

    ids = [*map(decode_range, starts.to_pylist(), ends.to_pylist())]
    return pa.record_batch(
        {"start": starts, "end": ends, "place": [shard_start] * len(ids), "ids": ids}
    )


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the token `ids` for each distinct [`start`, `end`) range, e.g. a batch of training windows.

    A shard is deserialized once per bundle of ranges, and only the symbols they cover are expanded.
    Ranges are clipped to the stream. Those with a null bound or no tokens produce no row.
    """

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(_decode_shard_ranges, batch.to_struct_array())

    shards = _read_shards(ranges.sparkSession, folder)
    grammars = shards.select("shard_start", "grammar_tokens", "grammars")
    bundles = null_safe_join(
        _group_ranges_by_shard(ranges, shards), grammars, ["shard_start"]
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    return (
        map_batches(bundles, decode, "start long, end long, place long, ids binary")
        .groupBy("start", "end")
        .agg(
            F.aggregate(
                sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids")
        )
    )
