"""Build packed training sequences from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input columns.
Null text is treated as empty, IDs may be null or duplicated, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.llm import decontamination, packing, pii, quality, queries, simhash
from coursetally.llm.tokens import Vocabulary
from coursetally.operators.evaluation import temporary_scratch
from coursetally.session import build_session
from coursetally.sources.datasets import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    return quality.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, keeping all rows and updating `n_chars` for modified text."""
    return pii.mask_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and its sequence position."""
    vocabulary = Vocabulary.from_file(queries.PACKING_TOKENIZER)
    chunks = packing.pack_documents(docs, vocabulary, queries.SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes a Parquet table named after it under `output_dir` (a new shared directory by
    default), which the next stage reads. A stage's intermediate results are released after the write.
    """
    docs = load(spark, sf_dir, "documents")
    output_dir = output_dir or queries.new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("out", help="new shared folder for the result of every stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir, options.out)
