"""Helpers for running NumPy code on bounded-size Arrow batches in Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coursetally.operators.evaluation import materialize

Batches = Iterable[pa.RecordBatch]

_LIBRARY_FOLDER = str(Path(__file__).resolve().parents[2])


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location to the workers' PYTHONPATH, in case it is not installed."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_FOLDER not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_FOLDER])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema | str
) -> DataFrame:
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        func, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def with_salt(df: DataFrame) -> DataFrame:
    """Add a pseudo-random salt column, `ticket`, for partitioning. Duplicate rows get different salts.

    A retried task could generate different salts, so the result is materialized before downstream use.
    """
    return materialize(
        df.withColumn("ticket", F.xxhash64(F.monotonically_increasing_id()))
    )


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` exceeds `max_bytes` by at most one value in each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // max_bytes)):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans batches. The input must be sorted by the numeric `key`."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def among(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the `values` that occur in `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        values = values.fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices `items[offsets[i]:offsets[i + 1]]` without copying them."""
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
