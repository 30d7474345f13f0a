"""Small synthetic corpora, plus the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an ber co dé el fu gar hi ión ko lum mü nor pa ris to".split()

# Column names the operators also use, added to the input to catch name collisions.
CLASHING_COLUMNS = [
    "row",
    "document_key",
    "chunk",
    "bucket",
    "fingerprint",
    "spans",
    "masked",
    "score",
    "length",
    "ids",
    "start",
    "offset",
    "seed",
    "words",
    "paragraph",
    "repeat",
    "size",
    "label",
    "count",
    "_packed",
]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int = 120) -> str:
    return " ".join(generate_words(seed, n_words))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "Two words? İ ΣΑΣ é \U0001f600\x00 漢字  \n\n it's <|endoftext|> done  "),
    (9006, "x" * 30_000),
    (9007, generate_text(9007, 60_000)),
    (9008, generate_text(9008)),
    (9008, generate_text(9008)),
    (9008, generate_text(9009)),
    (None, generate_text(9010)),
    (None, None),
    (-(2**62), generate_text(9011)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), "doc_id long, text string"
    )
    return docs.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})
