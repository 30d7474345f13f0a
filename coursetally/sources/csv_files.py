"""Read raw CSV input, and read and write data mart CSV exports. All files have a header row."""

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursetally.operators.evaluation import materialize
from coursetally.sources.csv_lines import parse_lines

_HEADER = "header"

# RFC 4180 quoting, with whitespace preserved.
_MART_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MalformedInputError(ValueError):
    """Raised when input data does not match its declared schema."""


@contextmanager
def _translate_path_not_found(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No input at {path}") from error
        raise


@dataclass(frozen=True)
class ParsedCsvBatch:
    """A parsed batch of CSV files. Each data line is either a valid row or a reject."""

    rows_with_file: DataFrame
    rejects: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.rows_with_file.drop("file_name")

    def require_well_formed(self) -> None:
        reject = self.rejects.first()
        if reject is not None:
            raise MalformedInputError(
                f"{reject.file_name}: {reject.reason}: {reject.line_text!r}"
            )


def _find_duplicate_headers(parsed_df: DataFrame, header_line: str) -> DataFrame:
    """Return each file's repeated header lines. Evaluation fails if a file has no header."""
    header_count = F.count_if(F.col("reason") == _HEADER)
    error_message = F.concat("file_name", F.lit(f" lacks the header {header_line}"))
    validated_count = F.when(header_count == 0, F.raise_error(error_message)).otherwise(
        header_count
    )
    repeat_counts_df = parsed_df.groupBy("file_name").agg(
        (validated_count - 1).cast("int").alias("repeats")
    )
    return repeat_counts_df.select(
        "file_name",
        F.explode(F.array_repeat(F.lit(header_line), F.col("repeats"))).alias(
            "line_text"
        ),
        F.lit("repeated_header").alias("reason"),
    )


def list_input_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `file_name` of every non-empty file under a directory, without opening any."""
    with _translate_path_not_found(path):
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(F.col("_metadata.file_path").alias("file_name"))


def read_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType,
    only: Sequence[str] | None = None,
) -> ParsedCsvBatch:
    """Read a CSV file, or all files under a directory, and parse the columns in `schema`.

    All files must have the same header. Columns are matched by name, in any order, and extra columns
    are ignored. Rejects have `file_name`, `line_text` and `reason`. Pass a subset of
    `list_input_files` as `only` to open just those files. Raises `FileNotFoundError` if the path
    is missing.

    The input is parsed once and materialized in shared scratch space, which backs both the valid
    rows and the rejects.
    """
    with _translate_path_not_found(path):
        raw_df = spark.read.option("recursiveFileLookup", "true").text(path)
    if only is not None:
        raw_df = raw_df.filter(F.col("_metadata.file_path").isin(list(only)))
    lines_df = raw_df.filter(F.col("value") != "").select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
        F.col("value").alias("line_text"),
    )

    header_row = lines_df.filter("in_first_block").first()
    header_line = ",".join(schema.names) if header_row is None else header_row.line_text
    header = next(csv.reader([header_line]))
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise MalformedInputError(
            f"{header_row.file_name} has no column {', '.join(missing_columns)}"
        )

    line, reason = F.col("line_text"), F.col("reason")
    parsed_df = materialize(
        parse_lines(lines_df, schema, header)
        .withColumn("reason", F.when(line == header_line, _HEADER).otherwise(reason))
        .select(
            *schema.names,
            "file_name",
            F.when(reason.isNotNull(), line).alias("line_text"),
            reason,
        )
    )
    malformed_df = parsed_df.filter(reason != _HEADER).select("file_name", line, reason)
    return ParsedCsvBatch(
        rows_with_file=parsed_df.filter(reason.isNull()).select(
            *schema.names, "file_name"
        ),
        rejects=malformed_df.union(_find_duplicate_headers(parsed_df, header_line)),
    )


def write_mart_csv(mart_df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files, each with a header. Reading them in name order preserves row order."""
    mart_df.write.mode("overwrite").options(**_MART_CSV_OPTIONS).csv(path)


def read_mart_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read mart CSV files, failing on any malformed record. The schema is inferred if omitted.

    Values may contain line breaks, so files are read in parallel but a single file is not split.
    """
    # An unquoted empty field is always null; setting `nullValue` keeps a quoted one as an empty string.
    reader = spark.read.options(
        **_MART_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue="\0null\0",
    )
    with _translate_path_not_found(path):
        return reader.csv(path, schema=schema, inferSchema=schema is None)
