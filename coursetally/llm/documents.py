"""Utilities for filtering and deduplicating documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))


def document_key() -> Column:
    """Build a key from the id and text hash to distinguish documents with duplicate or null ids."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), F.xxhash64(sanitized_text()))


def _to_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document_key"), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `document_key` is not in `excluded_keys`, preserving all columns."""
    return (
        _to_keyed_rows(docs)
        .join(excluded_keys.select("document_key"), "document_key", "left_anti")
        .select("row.*")
    )


def deduplicate_and_exclude(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Filter like `exclude_documents` and deduplicate by `document_key` in the same shuffle.

    Each task deduplicates locally before the shuffle. A left join is used because Catalyst would
    push an anti-join below the deduplication, sending all duplicates of a row to one task.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("document_key").orderBy(tiebreaker)
    )
    deduplicated = (
        _to_keyed_rows(docs)
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
    )
    exclusion_flags = (
        excluded_keys.select("document_key")
        .distinct()
        .withColumn("unwanted", F.lit(True))
    )
    return (
        deduplicated.join(exclusion_flags, "document_key", "left")
        .filter(F.col("unwanted").isNull())
        .select("row.*")
    )
