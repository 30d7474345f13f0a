"""Compare the JSON expressions with Python's parser on synthetic inputs, many intentionally malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F

from coursetally.functions import json_text

KEYS = ["price", "id"]
VALUES = [
    *(
        "1",
        "-0",
        "0",
        "1.50",
        "12345678.90",
        "9999999999999999.99",
        "1e2",
        "1E+999",
        "0.0000001",
    ),
    *(
        "true",
        "false",
        "null",
        '""',
        '"17"',
        '"1.50"',
        r'"é\"\\\n"',
        '"서예"',
        '"{[,"',
        r'"\"price\": 3"',
    ),
    *('"null"', '"price"', '":"', '": 5, "', '" "', '"}"', '"\U0001f3a8\u2028"'),
    *('{"price" : 1.0}', '[ 1.10, {"id": "]"} ]', "[]", '{"a":1,"a":2}'),
]
JSON_KEY_LITERALS = [
    '"price"',
    '"id"',
    r'"price"',
    '"Price"',
    '"memo"',
    '""',
    '"_seal"',
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
JSON_EDGE_CASES = [
    *(
        "",
        " ",
        "{}",
        " {} ",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_seal":"0"}]',
        "[{}]",
        "null",
        '""',
        "17",
    ),
    *(
        "{'id': 1}",
        "{id: 1}",
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": 1,}',
        '{"id": "\t"}',
        "﻿{}",
    ),
    '{"id": 1} // note',
    '{"memo": "' + r"\"A" * 50_000 + '", "price": 1.50}',
    '{"memo": "' + r"\"" * 50_000,
    "{" + '"id": 1, ' * 50_000 + '"id": 2}',
    *(
        '{"id": %s, "memo": %s, "price": %s}'
        % (number, '[{"price": ' * depth + "7.0" + "}]" * depth, number)
        for number in ("12345678.90", "1e2", "1.500")
        for depth in (0, 17, 250)
    ),
    '{"price": ' + "[ " * 500 + "1.50" + "]" * 500 + " }",
]


def reject(constant):
    raise ValueError(constant)


def parse_json_members(text):
    """Map each top-level key to its last (parsed value, raw text). Return None unless `text` is one JSON object."""
    try:
        if not isinstance(json.loads(text, parse_constant=reject), dict):
            return None
    except ValueError:
        return None
    decode = json.JSONDecoder().raw_decode
    remaining = text.strip()[1:].lstrip()
    members = {}
    while remaining != "}":
        key, end = decode(remaining)
        remaining = remaining[end:].lstrip(": \t\r\n")
        value, end = decode(remaining)
        members[key] = (value, remaining[:end])
        remaining = remaining[end:].lstrip(", \t\r\n")
    return members


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(0)
    samples = list(JSON_EDGE_CASES)
    for _ in range(12_000):
        pad, sep_pad = rng.choice([("", ""), ("", " "), (" ", " "), ("\n\t", "\n\t")])
        pairs = [
            f"{rng.choice(JSON_KEY_LITERALS)}{pad}:{sep_pad}{rng.choice(VALUES)}"
            for _ in range(rng.randrange(5))
        ]
        text = "{" + pad + f"{pad},{sep_pad}".join(pairs) + pad + "}"
        if rng.random() < 0.5:
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'"{}[],:\\0.e- x'])
                + text[pos + rng.randrange(2) :]
            )
        samples.append(text)
    return spark.createDataFrame([(text,) for text in samples], "text string")


def test_extract_text_fields_parses_strictly_and_preserves_raw_values(texts):
    for source, actual in texts.select(
        "text", json_text.extract_text_fields(F.col("text"), KEYS)
    ).collect():
        members, expected = parse_json_members(source), None
        if members is not None:
            pairs = (members.get(key, (None, None)) for key in KEYS)
            expected = tuple(
                value if isinstance(value, str | None) else raw_text
                for value, raw_text in pairs
            )
        assert actual == expected, source[:200]


@pytest.mark.parametrize("outlined", [False, True])
def test_infer_member_types_matches_python_parser(texts, outlined):
    text_col = F.col("text")
    types_col = json_text.infer_member_types(
        json_text.normalize_json_values(text_col) if outlined else text_col
    )
    for source, actual in texts.select("text", types_col).collect():
        members = parse_json_members(source)
        assert (actual is None) == (members is None), source[:200]
        expected = [
            (key, JSON_TYPE_NAMES.get(type(value), "number"))
            for key, (value, _) in (members or {}).items()
        ]
        assert sorted(map(tuple, actual or [])) == sorted(expected), source[:200]


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    payloads = ["é".encode(), b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xe2\x82", b""]
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload binary")
    actual = [
        row[0] for row in df.select(json_text.decode_utf8(F.col("payload"))).collect()
    ]
    assert actual == ["é", None, None, None, None, ""]
