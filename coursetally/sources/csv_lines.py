"""Parse CSV lines against a declared schema and flag malformed lines with a reject reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursetally.functions.csv_text import split_fields, unquote
from coursetally.functions.formats import PARSERS
from coursetally.operators.evaluation import with_columns_once


def filter_data_lines(archive_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines from an archive of numbered file lines."""
    return archive_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def parse_error_columns(schema: StructType) -> list[str]:
    """Return the names of the error flags added by `parse_lines`, one per column that has a parser."""
    return [f"bad_{field.name}" for field in schema if field.dataType in PARSERS]


def parse_lines(
    lines_df: DataFrame, schema: StructType, header: Sequence[str] | None = None
) -> DataFrame:
    """Parse `line_text` and add the typed columns defined by `schema`.

    `header` gives the field order and defaults to the schema's. Also adds `complete` (quotes are
    balanced and the field count is correct), `bad_<column>` flags for values in a complete line
    that fail to parse, and `reason`, which is null for a well-formed line.
    """
    header = list(header or schema.names)
    is_complete = F.coalesce(F.size("_fields") == len(header), F.lit(False))
    raw_columns = {
        f"_text_{name}": F.when(
            is_complete, unquote(F.get("_fields", header.index(name)))
        )
        for name in schema.names
    }
    parsed_columns, error_flags = {}, {}
    for field in schema:
        raw_value = F.col(f"_text_{field.name}")
        parsed_columns[field.name] = raw_value
        if field.dataType in PARSERS:
            parsed_columns[field.name] = PARSERS[field.dataType](raw_value)
            error_flags[f"bad_{field.name}"] = (
                raw_value.isNotNull() & F.col(field.name).isNull()
            )

    reason = F.when(~F.col("complete"), "incomplete")
    for flag in error_flags:
        reason = reason.when(F.col(flag), flag)

    split_df = lines_df.withColumn(
        "_fields", split_fields(F.col("line_text"))
    ).withColumns(raw_columns)
    parsed_df = with_columns_once(split_df, **parsed_columns, complete=is_complete)
    return (
        parsed_df.withColumns(error_flags)
        .withColumn("reason", reason)
        .drop("_fields", *raw_columns)
    )
