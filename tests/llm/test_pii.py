"""Tests for PII detection and masking. All addresses, numbers and accounts in this file are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from coursetally.llm import pii
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, get_executed_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    if not re.search("[@0-9]", text or ""):
        return []
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts, **options):
    rows = pii.find_pii(
        make_documents_df(spark, list(enumerate(texts))), **options
    ).collect()
    return [row["spans"] for row in sorted(rows)]


def test_basic_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    numeric_fragments = ["1", "25", "256", "007", "1.2.", "+1 ", "4242", "0000"]
    fragments = [*"@._-+ ()é\U0001f600\n", "a", "b.c", "x@y.z", *numeric_fragments]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [" ".join(rng.choices(numeric_fragments, k=6)) for _ in range(1000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3." + "9" * 30,
        "0" * 30 + "1.2.3.4",
    ]
    texts += [text for _, text in EDGE_CASE_ROWS]
    actual = [
        [span[:3] for span in spans if span[0] in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_detection_and_scoring_use_checksums_and_context(spark):
    cases = {
        "Pay DE89 3704 0044 0532 0130 00 now": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB82WEST12345698765433": [],
        "seen at 10.1.2.3": [("ip", 0.7)],
        "Client 10.1.2.3": [("ip", 1.0)],
        "version 10.1.2.3": [("ip", 0.5)],
        "from 2001:db8::8a2e:370:7334 at 12:30:45:10": [("ipv6", 0.6)],
        "SSN 123-45-6789, not 000-45-6789": [("ssn", 0.8)],
        "invoice 123-45-6789": [],
        "Call (202) 555-0143": [("local_phone", 0.6)],
        "part 202-555-0143": [],
        "Call +1 (202) 555-0143": [("phone", 1.0)],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize(
    ("unit", "n_spans"), [("7", 0), ("1 ", 0), ("a.", 0), ("é u@x.io ", 40_000)]
)
def test_masking_handles_long_repetitive_text_and_many_spans(spark, unit, n_spans):
    docs = make_documents_df(spark, [(1, "@ .1 +" + unit * 40_000)])
    assert pii.mask_pii(docs).first()["text"].count("<EMAIL>") == n_spans


def test_masking_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    masking_cases = {
        "\U0001f600 jo@example.org﻿ or 192.0.2.7.": "\U0001f600 <EMAIL>﻿ or <IP>.",
        "a.4242424242424242.b@192.0.2.7 x": "<EMAIL> x",
        "+1 192.0.2.7 555": "<PHONE>",
    }
    docs = make_documents_df(
        spark, [*enumerate(masking_cases), *EDGE_CASE_ROWS]
    ).withColumn("n_chars", F.lit(-1).cast("long"))
    masked_df = pii.mask_pii(docs, length_column="n_chars")
    assert masked_df.dtypes == docs.dtypes
    expected = [(i, text, len(text)) for i, text in enumerate(masking_cases.values())]
    assert_rows(
        masked_df.select("doc_id", "text", "n_chars"),
        expected + [(*row, -1) for row in EDGE_CASE_ROWS],
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(masked_df))


def test_empty_input(spark):
    assert collect_pii_spans(spark, []) == []


def test_masks_pii_adjacent_to_numbers_but_not_numeric_tables(spark):
    # Synthetic card and phone numbers.
    card = "4111111111111111"
    spaced_card = "4111 1111 1111 1111"
    phone = "+1 (555) 010-0199"
    masking_cases = {
        f"{card} {card}": "<LISTED_CARD> <LISTED_CARD>",
        f"192.0.2.17 {card}.": "<IP> <LISTED_CARD>.",
        f"{phone} 192.0.2.17": "<LISTED_PHONE> <IP>",
        f"{phone} {card}": "<LISTED_PHONE> <LISTED_CARD>",
        f"{spaced_card.replace(' ', '-')} 12/31": "<LISTED_CARD> 12/31",
        f"card {spaced_card} 12/31": "card <LISTED_CARD> 12/31",
    }
    non_pii_texts = [
        f"{spaced_card} 1200",
        "4111111111111112 12345",
        "+1.2345 6.7890 1.2345 6.7890",
    ]
    masked_df = pii.mask_pii(
        make_documents_df(spark, [*enumerate([*masking_cases, *non_pii_texts])])
    )
    assert_rows(
        masked_df.select("doc_id", "text"),
        [*enumerate([*masking_cases.values(), *non_pii_texts])],
    )
