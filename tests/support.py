"""Helpers shared by the tests."""

import io
import itertools
import math
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_SPARK_TYPES = {
    "BLOB": "binary",
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir`.

    Return the columns as (name, Spark type name) pairs, and the result rows.
    """
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, spark_types)), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def _normalised(row) -> tuple:
    return tuple(
        value.normalize() + 0 if hasattr(value, "normalize") else value for value in row
    )


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(_normalised, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, set(df.dtypes) ^ set(expected_dtypes)
    assert_rows(df, expected_rows)


def parametrize_sql_cases(*cases):
    """Parametrise a test with (query, statement) pairs, using the query names as test IDs."""
    return pytest.mark.parametrize(
        ("query", "statement"), cases, ids=[query.__name__ for query, _ in cases]
    )


def make_df_from_csv(
    spark: SparkSession, schema: StructType, csv_text: str
) -> DataFrame:
    """Build a typed DataFrame from comma-separated lines; empty or missing fields become null."""
    rows = [line.strip().split(",") for line in csv_text.strip().splitlines()]
    padded_rows = [
        [value or None for value in row] + [None] * (len(schema) - len(row))
        for row in rows
    ]
    raw_df = spark.createDataFrame(
        padded_rows, ", ".join(f"{name} string" for name in schema.names)
    )
    return raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in schema))


def list_partition_files(spark: SparkSession, table: str) -> dict[str, set[str]]:
    """Return a partitioned table's file names, grouped by innermost partition value."""
    spark.catalog.refreshTable(table)
    files_by_partition = defaultdict(set)
    for file in map(Path, spark.table(table).inputFiles()):
        files_by_partition[file.parent.name.partition("=")[2]].add(file.name)
    return dict(files_by_partition)


def get_rewritten_partitions(
    before: dict[str, set[str]], after: dict[str, set[str]]
) -> set[str]:
    """Return the partitions whose files differ between two results of `list_partition_files`."""
    return {
        partition
        for partition in {*before, *after}
        if before.get(partition) != after.get(partition)
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def files_read(spark: SparkSession) -> Iterator[list[str]]:
    """Record the input files of every DataFrame collected, checkpointed or written in the block."""
    files = []

    def track_input_files(method):
        def wrapper(self, *args, **kwargs):
            files.extend(
                (self._df if isinstance(self, DataFrameWriter) else self).inputFiles()
            )
            return method(self, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): ("collect", "checkpoint"),
        DataFrameWriter: ("insertInto", "parquet"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, track_input_files(getattr(cls, name)))
        yield files


class Interruption(Exception):
    """Raised by tests to simulate a job failure."""


@contextmanager
def _fail_after_writes(n_writes: int):
    """Raise `Interruption` immediately after the n-th file write or catalog change."""
    remaining = n_writes

    def inject_failure(method, is_write):
        def wrapper(self, first_arg, *args, **kwargs):
            nonlocal remaining
            result = method(self, first_arg, *args, **kwargs)
            if is_write(first_arg):
                remaining -= 1
                if remaining == 0:
                    raise Interruption
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("insertInto", "saveAsTable", "parquet"):
            patch.setattr(
                DataFrameWriter,
                name,
                inject_failure(getattr(DataFrameWriter, name), lambda _: True),
            )
        patch.setattr(
            SparkSession,
            "sql",
            inject_failure(SparkSession.sql, re.compile("ALTER|INSERT|DROP").match),
        )
        yield


def run_with_injected_failures(job: Callable[[], object]) -> None:
    """Rerun a job until it completes, injecting a failure after the n-th write on the n-th attempt."""
    for n_writes in itertools.count(1):
        try:
            with _fail_after_writes(n_writes):
                job()
        except Interruption:
            continue
        except StreamingQueryException as error:
            if Interruption.__name__ not in str(error):
                raise
        else:
            assert n_writes > 1, "the job wrote nothing"
            return
