"""Exact substring deduplication with fixed-block anchors.

Each text is split into non-overlapping blocks of half a window. Every window then contains a full
block, and a rolling hash of the same length (a probe) matches that block in every other occurrence
of the window. The algorithm has three steps:

1. Index the blocks and probe the index at every word position. Blocks seen at least twice are anchors.
2. Extend each anchor hit left and right to its enclosing windows. Equal windows are duplicates. Hits
   are never compared pairwise, so a passage may occur any number of times.
3. Merge overlapping duplicate windows into maximal repeats.

The texts are shuffled once, into chunks that all three steps reuse. Each chunk emits one row of packed
keys per index bucket, with each key at most twice, so a frequent passage cannot skew a bucket.
Probes are short hashes, because a false positive only costs an extension. Windows are compared on more
than 96 bits from two independent hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from coursetally.llm.documents import select_id_and_text
from coursetally.llm.tasks import (
    among,
    to_binary_array,
    flatten_bytes,
    run_bounds,
    add_library_to_worker_path,
    with_salt,
)
from coursetally.llm.words import Words, coverage_mask, rolling_hashes
from coursetally.session import shuffle_partitions

_WINDOW_DTYPE = np.dtype([("key", "<u8"), ("check", "<u4"), ("place", "<u4")])
_BYTES_PER_ROW = 16
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


def _binary_to_numpy(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return flatten_bytes(column)[0].view(dtype)


def _to_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket id in the high half and the hash's low 32 bits in the low half."""
    return ((hashes >> 32) * n_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _flag_duplicates(
    keys: np.ndarray, check_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over (key, check hash) pairs: duplicates excluding and including the first occurrence."""
    order = np.lexsort((check_hashes, keys))
    equals_previous = (keys[order[1:]] == keys[order[:-1]]) & (
        check_hashes[order[1:]] == check_hashes[order[:-1]]
    )
    occurs_earlier, occurs_later = np.zeros((2, len(keys)), bool)
    occurs_earlier[order[1:][equals_previous]] = occurs_later[
        order[:-1][equals_previous]
    ] = True
    return occurs_earlier, occurs_earlier | occurs_later


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort by text to keep chunk-level word positions stable, as row order can vary between shuffle reads."""
    return chunk.sort_by("text")


def _emit_probes(block_size: int, n_buckets: int, chunk: pa.Table) -> pa.Table:
    """Emit one row per bucket with the chunk's distinct fixed blocks and up to two copies of each probe."""
    words = Words.split(chunk["text"])
    starts = words.window_starts(block_size)
    probes = _to_bucket_keys(
        rolling_hashes(words.hashes(), block_size)[starts], n_buckets
    )
    blocks = np.unique(probes[words.places_in_text()[starts] % block_size == 0])
    probes.sort()
    probes = np.concatenate([probes[:2], probes[2:][probes[2:] != probes[:-2]]])
    bounds = run_bounds(probes >> 32)
    buckets = probes[bounds[:-1]] >> 32
    block_bounds = np.append(np.searchsorted(blocks >> 32, buckets), len(blocks))
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "blocks": to_binary_array(blocks.astype("<u4"), block_bounds),
            "probes": to_binary_array(probes.astype("<u4"), bounds),
        }
    )


def _find_anchors(bucket: pa.Table) -> pa.Table:
    """Return each chunk's probes that match both a block and another probe. Every block is also a probe."""
    data, offsets = flatten_bytes(bucket["probes"])
    probes = data.view("<u4")
    sorted_probes = np.sort(probes)
    blocks = np.unique(_binary_to_numpy(bucket["blocks"], "<u4"))
    anchors = blocks[
        among(blocks, sorted_probes[1:][sorted_probes[1:] == sorted_probes[:-1]])
    ]
    hits = np.flatnonzero(among(probes, anchors))
    bucket_keys = probes[hits].astype("<u8") | bucket["bucket"][0].as_py() << 32
    bounds = np.searchsorted(hits, offsets // probes.itemsize)
    chunk_anchors = pa.table(
        {"chunk": bucket["chunk"], "anchors": to_binary_array(bucket_keys, bounds)}
    )
    return chunk_anchors.filter(np.diff(bounds) > 0)


def _extend_anchors(
    window: int, block_size: int, n_buckets: int, chunk: pa.Table, anchors: pa.Table
) -> pa.Table:
    """Extend anchor hits to their enclosing windows and emit the distinct windows per bucket.

    `settled` holds the positions of windows already known to be duplicated within this chunk.
    """
    words = Words.split(chunk["text"])
    hashes = words.hashes()
    starts = words.window_starts(block_size)
    probes = _to_bucket_keys(rolling_hashes(hashes, block_size)[starts], n_buckets)
    hits = starts[among(probes, np.sort(_binary_to_numpy(anchors["anchors"], "<u8")))]
    max_extension = window - block_size
    positions = words.window_starts(window)
    positions = positions[
        coverage_mask(hits - max_extension, max_extension + 1, len(hashes))[positions]
    ]

    keys = rolling_hashes(words.hashes(seed=1), window)[positions]
    bucket_keys = _to_bucket_keys(rolling_hashes(hashes, window)[positions], n_buckets)
    seen_before, is_duplicate = _flag_duplicates(keys, bucket_keys)
    unique_idx = np.flatnonzero(~seen_before)
    unique_idx = unique_idx[np.argsort(bucket_keys[unique_idx])]
    windows = np.rec.fromarrays(
        [keys[unique_idx], bucket_keys[unique_idx], positions[unique_idx]],
        dtype=_WINDOW_DTYPE,
    )
    bounds = run_bounds(bucket_keys[unique_idx] >> 32)
    # Emit the within-chunk duplicates in an extra final row, using the chunk id as its bucket id.
    chunk_id = chunk["chunk"][0]
    local_duplicates = positions[is_duplicate].astype("<u4").tobytes()
    return pa.table(
        {
            "chunk": pa.repeat(chunk_id, len(bounds)),
            "bucket": np.append(
                (bucket_keys[unique_idx[bounds[:-1]]] >> 32).astype(np.int64),
                chunk_id.as_py(),
            ),
            "windows": to_binary_array(windows, np.append(bounds, len(windows))),
            "settled": [b""] * (len(bounds) - 1) + [local_duplicates],
        }
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return the start positions of each chunk's duplicate windows."""
    data, offsets = flatten_bytes(bucket["windows"])
    windows = data.view(_WINDOW_DTYPE)
    dup_idx = np.flatnonzero(_flag_duplicates(windows["key"], windows["check"])[1])
    positions = to_binary_array(
        windows["place"][dup_idx],
        np.searchsorted(dup_idx, offsets // _WINDOW_DTYPE.itemsize),
    )
    positions = pc.binary_join_element_wise(
        positions, bucket["settled"].cast(pa.binary()), b""
    )
    return pa.table({"chunk": bucket["chunk"], "places": positions}).filter(
        pc.not_equal(positions, b"")
    )


def _remove_repeated_spans(window: int, chunk: pa.Table, matches: pa.Table) -> pa.Table:
    words = Words.split(chunk["text"])
    removed = coverage_mask(
        np.unique(_binary_to_numpy(matches["places"], "<u4")).astype(np.int64),
        window,
        len(words.starts),
    )

    bounds = np.union1d(run_bounds(removed), words.firsts)
    is_repeat = removed[bounds[:-1]]
    starts = bounds[:-1][is_repeat]
    lengths = np.diff(bounds)[is_repeat]
    starts_in_doc = words.places_in_text()[starts]
    repeats = pa.StructArray.from_arrays(
        [starts_in_doc, starts_in_doc + lengths], ["start", "end"]
    )

    retained_idx = np.flatnonzero(~removed)
    retained_bounds = np.searchsorted(retained_idx, words.firsts)
    byte_offsets = np.append(
        np.column_stack([words.starts, words.ends]), len(words.data)
    )
    words_and_gaps = to_binary_array(words.data, byte_offsets)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(
            retained_bounds, words_and_gaps.take(2 * retained_idx)
        ),
        b" ",
    )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.firsts),
            "n_removed": np.diff(words.firsts - retained_bounds),
            "repeats": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.firsts), repeats
            ),
            "text": texts.view(pa.string()),
        }
    )


def partition_into_chunks(
    docs: DataFrame, chunk_bytes: int, n_tasks: int
) -> tuple[DataFrame, int]:
    """Return the (`doc_id`, `text`, `chunk`) rows and the chunk count, a multiple of `n_tasks`.

    Rows are assigned to chunks by hash. If the duplicates of a single row would exceed `chunk_bytes`,
    all rows are salted instead, at the cost of a materialized copy.
    """
    docs = select_id_and_text(docs).withColumn("ticket", F.xxhash64("doc_id", "text"))
    row_bytes = F.octet_length("text").cast("long") + _BYTES_PER_ROW
    key_sizes = docs.groupBy("ticket").agg(
        F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("each")
    )
    total_bytes, max_dup_bytes = key_sizes.agg(
        F.sum("together"), F.max(F.col("together") - F.col("each"))
    ).first()
    if (max_dup_bytes or 0) > chunk_bytes:
        docs = with_salt(docs)
    n_chunks = ((total_bytes or 0) // (chunk_bytes * n_tasks) + 1) * n_tasks
    return (
        docs.select("doc_id", "text", F.pmod("ticket", F.lit(n_chunks)).alias("chunk")),
        n_chunks,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and are not normalized. All occurrences are removed, including
    the first and those within a single document, so duplicate rows count as repeats of each other.
    For every row, returns `doc_id`, `n_words`, `n_removed`, the maximal `repeats` (`start` and `end`
    word offsets) and the remaining words as `text`, joined by single spaces. Null text has no words.

    `chunk_bytes` is roughly how much text a task processes at once. It does not affect the result.
    """
    add_library_to_worker_path(docs.sparkSession)
    block_size = (window + 1) // 2
    n_tasks = shuffle_partitions(docs.sparkSession)
    docs, n_chunks = partition_into_chunks(docs, chunk_bytes, n_tasks)

    def group_evenly(df: DataFrame, id_column: str) -> GroupedData:
        """Group by chunk or bucket id and assign groups to tasks round-robin, as hashing so few keys causes skew."""
        with_task_id = df.withColumn(
            "task", F.pmod(id_column, F.lit(n_tasks)).cast("int")
        )
        return with_task_id.repartitionById(n_tasks, F.col("task")).groupBy(
            "task", id_column
        )

    chunks = group_evenly(docs, "chunk")
    probes = chunks.applyInArrow(
        lambda chunk: _emit_probes(block_size, n_chunks, chunk),
        "chunk long, bucket long, blocks binary, probes binary",
    )
    anchors = group_evenly(probes, "bucket").applyInArrow(
        _find_anchors, "chunk long, anchors binary"
    )
    windows = chunks.cogroup(group_evenly(anchors, "chunk")).applyInArrow(
        lambda chunk, chunk_anchors: _extend_anchors(
            window, block_size, n_chunks, _sort_chunk(chunk), chunk_anchors
        ),
        "chunk long, bucket long, windows binary, settled binary",
    )
    duplicates = group_evenly(windows, "bucket").applyInArrow(
        _find_duplicate_windows, "chunk long, places binary"
    )
    return chunks.cogroup(group_evenly(duplicates, "chunk")).applyInArrow(
        lambda chunk, matches: _remove_repeated_spans(
            window, _sort_chunk(chunk), matches
        ),
        _RESULT_SCHEMA,
    )
