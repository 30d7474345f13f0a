"""Licence detection with a trained paragraph classifier, using only Spark's built-in functions.

A multinomial logistic regression on sparse word n-grams predicts a paragraph's licence family, or
`unknown`. Its temperature and the `unknown` bias are calibrated on held-out examples. A prediction
is accepted only if the paragraph also contains most of a template from that family.

Training examples are generated from the templates, so the model size is independent of the corpus
and every task gets a full copy. Paragraphs are classified map-side, and only confirmed notices are
shuffled. Paragraphs with no in-vocabulary word are skipped: they have no features or template words.
"""

import json
import random
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetally.functions.columns import let
from coursetally.llm.licence_notices import HARD_NEGATIVES, TEMPLATES, LicenceTemplate
from coursetally.operators.evaluation import materialize, with_columns_once

UNKNOWN = "unknown"

# Match a blank line or a line break at the end of a sentence; other line breaks are text wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)\s*+"

# Stop words for the templates' languages. They carry no signal alone and are used only in bigrams.
_STOP_WORDS = (
    "a",
    "and",
    "any",
    "are",
    "as",
    "be",
    "by",
    "c",
    "can",
    "for",
    "from",
    "in",
    "into",
    "is",
    "it",
    "its",
    "los",
    "may",
    "no",
    "nor",
    "not",
    "of",
    "or",
    "that",
    "the",
    "this",
    "to",
    "v",
    "with",
    "you",
)

_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated licence classifier. `intercepts` and each n-gram's `weights` align with `families`.

    `templates` maps each family to its templates' `licence` and `ngrams`. All fields are plain values,
    so the output of `dataclasses.asdict` can be serialized to JSON and reused in another session.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[dict]]

    @property
    def known_words(self) -> list[str]:
        return [ngram for ngram in self.weights if " " not in ngram]


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.array_remove(F.split(normalized, r"[^\p{L}\p{N}]++"), "")


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up entirely of stop words."""

    def build_bigram(word: Column, index: Column) -> Column:
        previous = F.get(words, index - 1)
        has_content_word = ~word.isin(*_STOP_WORDS) | ~previous.isin(*_STOP_WORDS)
        return F.when(has_content_word, F.concat(previous, F.lit(" "), word))

    unigrams = F.filter(words, lambda word: ~word.isin(*_STOP_WORDS))
    return F.array_distinct(
        F.concat(unigrams, F.array_compact(F.transform(words, build_bigram)))
    )


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        return let(
            _array_sum(exp_logits),
            lambda total: F.transform(exp_logits, lambda x: x / total),
        )

    max_logit = F.array_max(logits)
    return let(
        let(
            max_logit,
            lambda shift: F.transform(logits, lambda logit: F.exp(logit - shift)),
        ),
        normalize,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal from JSON. Catalyst parses it once, during constant folding."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a small DataFrame inside the JVM to avoid starting Python workers."""
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in column_types.items())
    row_array = _nested_literal(
        [dict(zip(column_types, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(row_array))


def _lookup_ngram_weights(ngrams: Column, weights: Mapping[str, list[float]]) -> Column:
    """Return each known `ngram` with its `weights`, using hash buckets because Spark map lookups are linear."""
    buckets = [{} for _ in weights]
    for ngram, class_weights in weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = class_weights
    hash_table = _nested_literal(buckets, "array<map<string, array<double>>>")

    def lookup_weights(ngram: Column) -> Column:
        bucket = hash_table[(F.crc32(ngram.cast("binary")) % len(buckets)).cast("int")]
        return F.struct(
            ngram.alias("ngram"), F.try_element_at(bucket, ngram).alias("weights")
        )

    return F.filter(
        F.transform(ngrams, lookup_weights),
        lambda feature: feature["weights"].isNotNull(),
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    return df.withColumn("ngrams", let(_tokenize(F.col("text")), _extract_ngrams))


def _generate_examples(
    templates: Sequence[LicenceTemplate], hard_negatives: Sequence[str], n_variants: int
) -> Iterator[tuple[str, str, bool]]:
    """Yield (family, text, held_out) examples. Variants may drop a word and append a hard negative."""
    rng = random.Random(0)
    positives = [(family, text) for family, _, text in templates]
    # Use random pairs of template words as negatives, since isolated words are not a notice.
    template_words = sorted(
        {word for _, text in positives for word in re.findall(r"\w+", text)}
    )
    negatives = [
        "",
        *hard_negatives,
        *(" and ".join(rng.choices(template_words, k=2)) for _ in templates),
    ]
    for family, text in [*positives, *product([UNKNOWN], negatives)]:
        yield family, text, False
        for variant in range(n_variants):
            words = text.split()
            if len(words) > 4:
                del words[rng.randrange(len(words) // 2)]
            yield family, " ".join(
                [*words, rng.choice(["", *hard_negatives])]
            ), variant == 0


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class bias that minimize log loss on held-out examples."""
    grid = F.lit(
        [
            [temperature, bias]
            for temperature, bias in product(_TEMPERATURES, _UNKNOWN_BIASES)
        ]
    )
    temperature = F.col("setting")[0]
    bias = F.col("setting")[1]

    def calibrate(margin: Column, label: Column) -> Column:
        return margin / temperature + F.when(label == 0, bias).otherwise(0)

    trials = held_out.withColumn("setting", F.explode(grid))
    trials = trials.withColumn("logits", F.transform("margins", calibrate))
    loss = -F.sum(F.log(_softmax(F.col("logits"))[F.col("label")]))
    best = (
        trials.groupBy("setting")
        .agg(loss.alias("loss"))
        .orderBy("loss", "setting")
        .first()
    )
    return tuple(best["setting"])


def train(
    spark: SparkSession,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    n_variants: int = 3,
) -> LicenceModel:
    """Fit the classifier on templates, hard negatives and `n_variants` variants of each (one held out)."""
    families = [UNKNOWN, *sorted({template.family for template in templates})]
    rows = (
        (families.index(family), *rest)
        for family, *rest in _generate_examples(templates, hard_negatives, n_variants)
    )
    examples = materialize(
        _with_ngrams(
            _create_literal_df(
                spark, rows, label="int", text="string", held_out="boolean"
            )
        )
    )
    template_ngrams = _with_ngrams(
        _create_literal_df(
            spark, templates, family="string", licence="string", text="string"
        )
    )
    template_ngrams = template_ngrams.select("family", "licence", "ngrams").collect()
    vocabulary = sorted(
        {ngram for template in template_ngrams for ngram in template["ngrams"]}
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    examples = vectorizer.transform(examples)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(examples.filter(~F.col("held_out")))
    margins = vector_to_array("rawPrediction").alias("margins")
    held_out = lr_model.transform(examples.filter("held_out")).select("label", margins)
    temperature, unknown_bias = _fit_calibration(held_out)

    intercepts = (lr_model.interceptVector.toArray() / temperature).tolist()
    intercepts[0] += unknown_bias
    weights = dict(
        zip(vocabulary, (lr_model.coefficientMatrix.toArray().T / temperature).tolist())
    )
    templates_by_family = {}
    for family, licence, ngrams in template_ngrams:
        templates_by_family.setdefault(family, []).append(
            {"licence": licence, "ngrams": ngrams}
        )
    return LicenceModel(families, intercepts, weights, templates_by_family)


def classify_paragraphs(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict the `family` and its `probability` for each paragraph with an in-vocabulary word.

    Also returns `doc_id`, the zero-based `paragraph` index and its in-vocabulary `ngrams`. There is
    no shuffle, so duplicate input rows produce duplicate paragraphs.
    """
    exploded = F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    paragraphs = with_columns_once(
        docs.select("doc_id", exploded), words=_tokenize(F.col("text"))
    )
    paragraphs = paragraphs.filter(
        F.exists("words", lambda word: word.isin(model.known_words))
    )
    features = with_columns_once(
        paragraphs,
        features=_lookup_ngram_weights(_extract_ngrams(F.col("words")), model.weights),
    )
    logits = F.aggregate(
        "features.weights",
        F.lit(model.intercepts).cast("array<double>"),
        lambda acc, weights: F.zip_with(
            acc, weights, lambda total, weight: total + weight
        ),
    )
    scored = with_columns_once(features, probabilities=let(logits, _softmax))
    max_probability = F.array_max("probabilities")
    family = F.element_at(
        F.lit(model.families),
        F.array_position("probabilities", max_probability).cast("int"),
    )
    return scored.select(
        "doc_id",
        "paragraph",
        family.alias("family"),
        max_probability.alias("probability"),
        F.col("features.ngram").alias("ngrams"),
    )


def find_notices(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return the paragraphs that match a template from their predicted family.

    Returns `doc_id`, `paragraph`, `family`, `probability`, and the closest template's `licence` and
    `similarity` (the fraction of its n-grams found in the paragraph). Ties go to the longer template,
    then to the identifier that sorts last. Duplicate rows are removed.
    """

    def score_template(template: Column) -> Column:
        n_ngrams = F.size(template["ngrams"])
        similarity = F.try_divide(
            F.size(F.array_intersect(template["ngrams"], "ngrams")), n_ngrams
        )
        return F.struct(
            similarity.alias("similarity"),
            n_ngrams,
            template["licence"].alias("licence"),
        )

    predictions = classify_paragraphs(docs, model).filter(
        F.col("probability") >= min_probability
    )
    templates_schema = "array<struct<licence: string, ngrams: array<string>>>"
    templates = _create_literal_df(
        docs.sparkSession,
        model.templates.items(),
        family="string",
        templates=templates_schema,
    )
    best_matches = with_columns_once(
        predictions.join(F.broadcast(templates), "family"),
        closest=F.array_max(F.transform("templates", score_template)),
    )
    notices = best_matches.select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "closest.licence",
        "closest.similarity",
    )
    return notices.filter(F.col("similarity") >= min_similarity).distinct()


def scan_documents(docs: DataFrame, model: LicenceModel, **options) -> DataFrame:
    """Return one row per `doc_id` with `n_notices`, the distinct `licences` and the best match.

    The best match supplies `family`, `licence`, `probability` and `similarity`. If there is no notice
    (e.g. null or empty text), the family is `unknown` and the other three are null. Rows with the same
    id, including null, are treated as one document. `options` are passed to `find_notices`.
    """
    notices = find_notices(docs, model, **options)
    per_document = notices.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    per_document = per_document.agg(
        F.max(F.struct("similarity", "probability", "licence", "family")).alias("best"),
        F.count("licence").alias("n_notices"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    )
    family = F.coalesce("best.family", F.lit(UNKNOWN)).alias("family")
    return per_document.select(
        "doc_id",
        family,
        "best.licence",
        "best.probability",
        "best.similarity",
        "n_notices",
        "licences",
    )
