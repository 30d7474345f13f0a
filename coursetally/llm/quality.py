"""Document quality classifier based on supervised subword embeddings.

Follows Joulin et al., "Bag of tricks for efficient text classification" (2017): word and character
n-grams are hashed to learned embeddings, mean-pooled per document, and classified by a softmax layer.
The model is trained with stochastic gradient descent on a bounded sample. Its size depends only on
the config, so it can be broadcast to score a corpus of any size without a shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetally.llm.documents import select_id_and_text
from coursetally.llm.tasks import add_library_to_worker_path
from coursetally.llm.words import iter_word_batches

# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)

# A short text concentrates its gradient on a few embeddings, so updates are clipped to keep training stable.
_MAX_LOGIT_CHANGE = 4.0


@dataclass(frozen=True)
class QualityModelConfig:
    """Model and training hyperparameters.

    Training samples untruncated texts by id hash, up to `max_examples` texts and `max_bytes` in
    total. It runs for `epochs` epochs, or more if needed to reach `min_steps`.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    shortest_ngram: int = 2
    longest_ngram: int = 4
    epochs: int = 3
    min_steps: int = 3_000
    learning_rate: float = 8.0
    max_examples: int = 4_000
    max_bytes: int = 64 << 20
    seed: int = 0

    def features(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield batches of hash buckets for all words, word bigrams and character n-grams.

        A bigram is hashed by the difference of its word hashes, so all bigrams of two identical words
        share one embedding. Spaces mark word boundaries. Bucket 0 is the end-of-text marker and is
        always emitted, so an empty text still has an embedding.
        """
        yield np.zeros(1, np.uint32)
        for words in filter(None, iter_word_batches(text)):
            word_hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
            hashes = [word_hashes, (np.diff(word_hashes) + 1) * _HASH_FACTOR]
            padded_text = b" ".join([b"", *words, b""]).decode(errors="replace")
            code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
            ngrams = np.ones(len(code_points) + 1, np.uint32)
            for length in range(1, self.longest_ngram + 1):
                ngrams = (ngrams[:-1] ^ code_points[length - 1 :]) * _HASH_FACTOR
                if length >= self.shortest_ngram:
                    hashes.append(ngrams)
            yield np.concatenate(hashes) >> (32 - self.bucket_bits)

    def shares(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets in a text's `features` and their relative frequencies."""
        n_buckets = 1 << self.bucket_bits
        if len(text) < n_buckets:
            buckets, counts = np.unique(
                np.concatenate([*self.features(text)]), return_counts=True
            )
        else:
            counts = sum(
                np.bincount(batch, minlength=n_buckets) for batch in self.features(text)
            )
            buckets = np.flatnonzero(counts)
            counts = counts[counts > 0]
        return buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one embedding per bucket and a softmax layer over the mean embedding."""

    settings: QualityModelConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for each untruncated text. Null text is treated as empty."""
        add_library_to_worker_path(spark)
        # Mean pooling and the output layer are both linear, so logits can be precomputed per bucket.
        bucket_logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        config = self.settings
        broadcast_logits = spark.sparkContext.broadcast(bucket_logits)

        def compute_logits(text: bytes) -> np.ndarray:
            total, count = np.zeros(2), 0
            for buckets in config.features(text):
                total += broadcast_logits.value.take(buckets, axis=1).sum(
                    axis=1, dtype=np.float64
                )
                count += len(buckets)
            return total / count

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            logits = np.array(
                [compute_logits(text.as_py() or b"") for text in texts]
            ).reshape(-1, 2)
            return pa.array(_softmax(logits)[:, 1])

        return quality(text.cast("binary"))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: QualityModelConfig
) -> list[tuple[bytes, int]]:
    """Collect the (text, label) sample for `train`, in an order independent of partitioning."""
    docs = select_id_and_text(docs)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(F.col("quality").cast("int")).alias("label"))
        .join(docs, "doc_id", "left_semi")
        .withColumn("ticket", F.xxhash64("doc_id", F.lit(config.seed)))
        .orderBy("ticket", "doc_id")
        .limit(config.max_examples)
    )
    hashed_docs = docs.withColumns(
        {"size": F.octet_length("text"), "text_hash": F.xxhash64("text")}
    )
    candidates = (
        hashed_docs.filter(F.col("size") <= config.max_bytes)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "ticket")
        .agg(F.min(F.struct("text_hash", "size")).alias("version"))
    )
    cumulative_bytes = F.sum("version.size").over(Window.orderBy("ticket", "doc_id"))
    within_budget = candidates.select(
        "*", "version.text_hash", cumulative_bytes.alias("so_far")
    )
    within_budget = within_budget.filter(F.col("so_far") <= config.max_bytes)
    examples = hashed_docs.join(F.broadcast(within_budget), ["doc_id", "text_hash"])
    examples = examples.select(
        "ticket", "doc_id", F.col("text").cast("binary"), "label"
    ).distinct()
    return [(bytes(text), label) for _, _, text, label in sorted(examples.collect())]


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityModelConfig = QualityModelConfig(),
) -> QualityModel:
    """Train a classifier to predict `labels.quality` (0 or 1) from text alone, joining on `doc_id`.

    Other label values, null labels and null ids are ignored. Conflicting labels resolve to 0, and
    if an id has several texts, the one with the lowest hash is used. With no training examples,
    every text scores 0.5.
    """
    examples = sample_training_data(docs, labels, config)
    rng = np.random.default_rng(config.seed)
    shape = 1 << config.bucket_bits, config.dimensions
    embeddings = (rng.uniform(-1, 1, shape) / config.dimensions).astype(np.float32)
    output = np.zeros((config.dimensions, 2), np.float32)

    epochs = (
        max(config.epochs, -(-config.min_steps // len(examples))) if examples else 0
    )
    example_order = [
        index for _ in range(epochs) for index in rng.permutation(len(examples))
    ]
    for step, index in enumerate(example_order):
        text, label = examples[index]
        buckets, frequencies = config.shares(text)
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ output)
        error[label] -= 1
        lr = config.learning_rate * (1 - step / len(example_order))
        logit_change = (
            lr
            * abs(error[0])
            * (mean @ mean + (frequencies @ frequencies) * np.square(output).sum())
        )
        error *= lr / max(logit_change / _MAX_LOGIT_CHANGE, 1)
        embeddings[buckets] = vectors - np.outer(frequencies, output @ error)
        output -= np.outer(mean, error)
    return QualityModel(config, embeddings, output)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, keeping all columns."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) >= min_score)
