"""PII detection and masking using only built-in Spark functions, with no shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum confirms
them, and context words raise or lower their score. The patterns use possessive quantifiers and match
only from the start of a character run, to avoid catastrophic backtracking and stack overflows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import let
from coursetally.operators.evaluation import with_columns_once

_CONTEXT_CHARACTERS = 40
_SUPPORT_POINTS, _DOUBT_POINTS = 30, 20
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, points: int>>"
)
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        )

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return (
        F.aggregate(
            weighted_digits, F.lit(0), lambda total, digit: total + digit.cast("int")
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 13616 (IBAN) checksum.

    With the first four characters moved to the end and letters read as numbers (A = 10), the value
    modulo 97 must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return _digit_count_validator(12, 19)(match) & passes_luhn(_extract_digits(match))


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    n_groups = F.regexp_count(match, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(match, F.lit("(?=::)"))
    is_complete = ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )
    return is_complete & ~match.rlike("^:[^:]|[^:]:$") & match.rlike("[0-9]")


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection and scoring rules for one PII type.

    `pattern` runs only on texts that match the cheaper `hint` prefilter. A match that passes `valid`
    gets a base score of `points` out of 100. A nearby `supporting` word raises the score, and a
    nearby `doubting` word lowers it.
    """

    kind: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    points: int
    supporting: Sequence[str]
    doubting: Sequence[str]


_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_IDENTIFIER_CONTEXT_WORDS = ("order", "invoice", "isbn", "serial", "tracking", "sku")

EMAIL = Recognizer(
    kind="email",
    hint="@",
    pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    valid=F.isnotnull,
    points=90,
    supporting=("email", "e-mail", "mail", "mailto", "contact", "correo", "courriel"),
    doubting=("git", "ssh", "scp"),
)
IP = Recognizer(
    kind="ip",
    hint=r"\.[0-9]",
    pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    valid=_is_ipv4,
    points=70,
    supporting=("ip", "address", "host", "client", "server", "login"),
    doubting=("version", "release", "build", "section"),
)
CARD = Recognizer(
    kind="card",
    hint="[0-9]",
    pattern="[0-9](?:[ -]?[0-9]){11,}+",
    valid=_is_card,
    points=80,
    supporting=(
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "carte",
        "tarjeta",
    ),
    doubting=_IDENTIFIER_CONTEXT_WORDS,
)
PHONE = Recognizer(
    kind="phone",
    hint=r"\+",
    pattern=r"\+[0-9][ ().0-9-]+[0-9]",
    valid=_digit_count_validator(9, 15),
    points=70,
    supporting=_PHONE_CONTEXT_WORDS,
    doubting=_IDENTIFIER_CONTEXT_WORDS,
)
IBAN = Recognizer(
    kind="iban",
    hint="[0-9]",
    pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
    valid=_is_iban,
    points=80,
    supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    doubting=_IDENTIFIER_CONTEXT_WORDS,
)
IPV6 = Recognizer(
    kind="ipv6",
    hint=":",
    pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){3,8}+[0-9A-Fa-f]{0,4}+(?![\w:])",
    valid=_is_ipv6,
    points=60,
    supporting=IP.supporting,
    doubting=("fingerprint", "checksum"),
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    kind="ssn",
    hint="-",
    pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    valid=_is_social_security_number,
    points=50,
    supporting=("ssn", "social security", "taxpayer"),
    doubting=_IDENTIFIER_CONTEXT_WORDS,
)
LOCAL_PHONE = Recognizer(
    kind="local_phone",
    hint="[0-9]",
    pattern=(
        r"(?<![\w+(.-]|[0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?!\w|[ .-][0-9])"
    ),
    valid=_digit_count_validator(9, 12),
    points=30,
    supporting=_PHONE_CONTEXT_WORDS,
    doubting=_IDENTIFIER_CONTEXT_WORDS,
)

# Issuer prefixes for Visa, Mastercard, American Express, JCB, UnionPay and Discover.
_CARD_ISSUER_PATTERN = "(?=4|5[1-5]|2[2-7]|3[457]|6[025])"


def _number_adjacent_card_pattern(pattern: str) -> str:
    return f"(?<![0-9]){_CARD_ISSUER_PATTERN}(?:(?<=[0-9][ -])(?:{pattern})(?![0-9])|(?:{pattern})(?=[ -][0-9]))"


# CARD and PHONE consume a whole run of numbers, so validation fails if it includes an adjacent value
# such as an expiry date. These three recognizers match inside such runs. Space-separated groups of
# four digits may be tabular data, so they require a supporting context word.
LISTED_CARD = replace(
    CARD,
    kind="listed_card",
    pattern=_number_adjacent_card_pattern("[0-9]{15,16}|[0-9]{4}(?:-[0-9]{4}){3}"),
    points=60,
)
LISTED_CARD_GROUPS = replace(
    LISTED_CARD,
    pattern=_number_adjacent_card_pattern("[0-9]{4}(?: [0-9]{4}){3}"),
    points=30,
)
LISTED_PHONE = replace(
    PHONE,
    kind="listed_phone",
    pattern=r"\+(?=[1-9](?:[ ().-]*+[0-9]){15})(?:[0-9][ ()-]{0,2}+){9}[0-9]++",
    points=60,
)

# Valid matches from these recognizers meet the default threshold regardless of context.
BASIC_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
_LISTED_RECOGNIZERS = (LISTED_CARD, LISTED_CARD_GROUPS, LISTED_PHONE)
RECOGNIZERS = (
    *BASIC_RECOGNIZERS,
    IBAN,
    IPV6,
    SOCIAL_SECURITY_NUMBER,
    LOCAL_PHONE,
    *_LISTED_RECOGNIZERS,
)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Uses recursive doubling, because appending one element at a time would take quadratic time.
    """

    def combine_shifted(totals: Column, exponent: Column) -> Column:
        shift = F.call_function("shiftleft", F.lit(1), exponent)
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), shift), totals), 1, F.size(totals)
        )
        return F.zip_with(
            totals, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
            values,
            combine_shifted,
        )

    return let(numbers.cast("array<int>"), scan)


def _context_word_flag(context: Column, words: Sequence[str]) -> Column:
    return (
        context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
        if words
        else F.lit(0)
    )


def _find_valid_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return scored spans for the leftmost non-overlapping matches that pass validation.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            width = F.lit(_CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(gaps[index], width), F.left(gaps[index + 1], width)
            )
            points = (
                recognizer.points
                + _SUPPORT_POINTS * _context_word_flag(context, recognizer.supporting)
                - _DOUBT_POINTS * _context_word_flag(context, recognizer.doubting)
            )
            fields = (
                end - F.length(matches[index]),
                F.lit(rank),
                end,
                F.lit(recognizer.kind),
                points,
            )
            return F.when(recognizer.valid(matches[index]), F.struct(*fields))

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.filter(
            F.transform(_prefix_scan(lengths, add), build_span),
            lambda span: span.isNotNull(),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.rlike(recognizer.hint), let(candidates, locate_matches)).cast(
            _SPANS_TYPE
        ),
        F.array(),
    )


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the `kind`, `start`, `end` and `score` of every PII span in the full text.

    Offsets are zero-based, in code points, and end-exclusive. Spans of different kinds may overlap.
    They are sorted by start offset, then by recognizer order. Null text yields an empty array.
    """
    spans = F.concat(
        *(
            _find_valid_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted_spans = F.filter(
        F.sort_array(spans), lambda span: span["points"] / 100 >= min_score
    )
    return F.transform(
        accepted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            F.least(span["points"] / 100, F.lit(1.0)).alias("score"),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span from `pii_spans` with a tag such as `<EMAIL>`. Overlapping spans share one tag."""

    def apply_masks(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def mask_span(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            previous_end = max_ends[index]
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    # UTF-32 is fixed-width, so slicing does not have to scan all the preceding text.
    encoded = F.encode(text, "UTF-32")
    ends = _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    masked_text = let(
        encoded,
        lambda utf32_text: let(
            ends, lambda max_ends: apply_masks(utf32_text, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def find_pii(docs: DataFrame, **options) -> DataFrame:
    """Return the `doc_id` and PII `spans` of every row. `options` are passed to `pii_spans`."""
    texts = docs.select("doc_id", "text")
    return with_columns_once(texts, spans=pii_spans(F.col("text"), **options)).drop(
        "text"
    )


def mask_pii(docs: DataFrame, length_column: str | None = None, **options) -> DataFrame:
    """Mask PII in `text`, keeping all rows and columns.

    If given, `length_column` is updated to the length of the masked text. Rows without PII,
    including those with null text, are returned unchanged.
    """
    row = F.col("row")
    text = F.col("row.text")
    spans = F.col("spans")
    annotated = with_columns_once(
        docs.select(F.struct("*").alias("row")), spans=pii_spans(text, **options)
    )
    masked_row = row.withField("text", F.col("masked"))
    if length_column:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        masked_row = masked_row.withField(length_column, length)
    annotated = annotated.withColumn("masked", mask_spans(text, spans))
    return annotated.select(
        F.inline(F.array(F.when(F.size(spans) > 0, masked_row).otherwise(row)))
    )
