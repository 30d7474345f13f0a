"""Queries that run each operator with its production settings on a full table in a data directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.llm import (
    decontamination,
    licences,
    packing,
    pii,
    quality,
    repeats,
    search,
    simhash,
    token_store,
    warc,
)
from coursetally.llm.tokens import Vocabulary
from coursetally.operators.evaluation import materialize
from coursetally.sources.datasets import load
from coursetally.sources.workspace import get_checkpoint_dir

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_QUALITY = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
STORE_TOKENIZER = "byte_bpe_50k.json"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), scale=64).alias("vector")
    )
    index = materialize(search.build_index(vectors))
    return search.top_k(index, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = load(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    docs = load(spark, data_dir, "documents")
    vocabulary = Vocabulary.from_file(PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(docs, vocabulary, SEQUENCE_TOKENS)
    return packing.assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence each document declares, or `unknown`."""
    scanned = licences.scan_documents(
        load(spark, data_dir, "documents"), licences.train(spark)
    )
    return scanned.withColumn("licences", F.array_join("licences", ","))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 35 or more words, and hash the remaining text."""
    deduplicated = repeats.remove_repeated_passages(
        load(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, with a 20% holdout."""
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train(load(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_model(spark, data_dir).score(spark, F.col("text"))
    docs = load(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a shared scratch directory, and summarize the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    chunk_bytes = 32 << 10
    warc.write_pages(
        load(spark, data_dir, "pages"),
        archive_dir,
        min_revisit_bytes=1000,
        chunk_bytes=chunk_bytes,
    )
    records = warc.summarize_records(
        warc.read_chunks(warc.read_manifest(spark, archive_dir), chunk_bytes)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a span digest for the basic PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    basic_kinds = [recognizer.kind for recognizer in pii.BASIC_RECOGNIZERS]
    return pii.find_pii(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        F.sha2(format_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in a shared scratch directory, and summarize the rows read back."""
    store_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.from_file(STORE_TOKENIZER)
    token_store.write_tokens(load(spark, data_dir, "documents"), vocabulary, store_dir)
    stored_docs = token_store.read_documents(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, in any order."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(docs, benchmark)
