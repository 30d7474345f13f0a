"""Checkpointing, materialization and caching helpers that avoid recomputation."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.sources.workspace import resolve_hadoop_path, get_checkpoint_dir

_active_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch_in_use"
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, creating it under the shared root if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(spark))
    return sc.getCheckpointDir()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the checkpoint directory and read them back.

    Use this instead of `truncate_lineage` before a join, so Spark picks the join strategy from the
    actual data size. A checkpoint keeps the original plan's size estimate, which is multiplied by
    every join and grows without bound in a loop.
    """
    spark = rows.sparkSession
    path = f"{_get_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    _active_scratch_paths.get([]).append((spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created within the block or job."""
    token = _active_scratch_paths.set(scratch_dirs := [])
    try:
        yield
    finally:
        _active_scratch_paths.reset(token)
        for spark, scratch_dir in scratch_dirs:
            filesystem, path = resolve_hadoop_path(spark, scratch_dir)
            filesystem.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a column's expression into every pushed-down filter, which would parse a
    message once per predicate. The generator used here blocks predicate pushdown.
    """
    struct_array = F.array(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return rows.withColumn("_packed", struct_array).select(
        *rows.columns, F.inline_outer("_packed")
    )
