"""Strict parsing of JSON objects.

`from_json` alone is too permissive for monetary data: it ignores trailing content after the first
value, and it converts decimals to doubles, so 12345678.90 is returned as `1.23456789E7`. These
expressions avoid both problems.

Nearly all events are *flat*: they have no nested arrays or objects, and no escapes in their keys. A
single regex validates these and extracts their values, so only the rest fall back to the parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from coursetally.functions.columns import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"

# JSON token patterns from RFC 8259.
_SPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_STRING_BODY = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
_SCALAR = f"(?:{_STRING}|{_NUMBER}|null|true|false)"
_COLON = f"{_SPACE}:{_SPACE}"

# This character never appears in valid JSON, so it is safe to use as a delimiter.
_SEPARATOR = "\x1f"

# Tokenizes valid JSON. Keys include their colon; commas and closing brackets include leading whitespace.
_JSON_TOKEN = rf"{_STRING}(?:{_COLON})?+|{_SPACE}[,\]}}]|[\[{{]|[-+.\w]++|\s++"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def extract_text_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract top-level values into a struct, or return null unless `text` is exactly one valid JSON object.

    Strings are decoded, other values keep their raw text, and JSON nulls or missing keys become null.
    For duplicate keys, the last value is used. Keys must consist of ASCII letters, digits and underscores.
    """
    return F.coalesce(
        _extract_flat_fields(text, keys), _extract_fields_with_parser(text, keys)
    )


def normalize_json_values(text: Column) -> Column:
    """Blank out string values and truncate numbers to one digit, preserving the `infer_member_types` result.

    Most messages in a topic normalize to one of a few distinct strings.
    """
    prefix_pattern = rf'\G([^"]*+{_STRING}{_COLON})'
    value_pattern = rf'(?:("){_STRING_BODY}"|(?=-?+([0-9])){_NUMBER}(?={_SPACE}[,}}]))'
    return F.regexp_replace(text, prefix_pattern + value_pattern, "$1$2$2$3")


def infer_member_types(text: Column) -> Column:
    """Return an array pairing each top-level `json_key` with the `json_type` of its last value.

    Return null unless `text` is exactly one valid JSON object.
    """

    def infer_type(member: Column) -> Column:
        first_char = F.substring(member["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("json_key"),
            json_type.alias("json_type"),
        )

    # Prefix every string with `s` to distinguish "17" from 17 after both are parsed as strings.
    tagged_json = F.regexp_replace(text, rf'\G([^"]*+")({_STRING_BODY}")', "$1s$2")
    members = F.map_entries(
        _parse_object(tagged_json, MapType(StringType(), StringType()))
    )
    return F.transform(let(members, _deduplicate_members), infer_type)


def _extract_flat_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract fields by regex (the `extract_text_fields` fast path); null unless `text` is a flat object."""
    fields_pattern = "|".join(f'{key}"{_COLON}({_SCALAR})' for key in keys)
    member_pattern = f'"(?:{fields_pattern}|{_UNESCAPED}"{_COLON}{_SCALAR}){_SPACE}'
    object_pattern = rf'{_SPACE}\{{{_SPACE}(?:{member_pattern}(?:,{_SPACE}(?=")|(?=\}})))*+(\}}){_SPACE}\z'
    # One capture group per key, plus a final group that captures the closing brace only on a full match.
    replacement = _SEPARATOR.join(f"${index}" for index in range(1, len(keys) + 2))
    tokens = F.split(
        F.regexp_replace(text, rf"(?s)\A(?:{object_pattern}|.*+)", replacement),
        _SEPARATOR,
    )

    def to_struct(values: Column) -> Column:
        fields = (values[index].alias(key) for index, key in enumerate(keys))
        return F.when(values[len(keys)].isNotNull(), F.struct(*fields))

    return let(F.transform(tokens, _decode_scalar), to_struct)


def _decode_scalar(token: Column) -> Column:
    decoded = F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>")[0]
    return (
        F.when(token.contains("\\"), decoded)
        .when(token.startswith('"'), F.substr(token, F.lit(2), F.length(token) - 2))
        .when(~token.isin("", "null"), token)
    )


def _extract_fields_with_parser(text: Column, keys: Sequence[str]) -> Column:
    """Extract fields from any input using Spark's JSON parser (the `extract_text_fields` fallback)."""

    def restore_raw_values(parsed: Column) -> Column:
        fields = (_restore_raw_value(text, key, parsed[key]).alias(key) for key in keys)
        return F.when(parsed.isNotNull(), F.struct(*fields))

    schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_FIELD)]
    )
    return let(_parse_object(text, schema), restore_raw_values)


def _parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse exactly one valid JSON object, returning null for any other input.

    The input is parsed as the first of two array elements. The second is a sentinel containing the
    input's hash, which is found at that position only if there is no trailing content. The parser
    also recovers from some errors inside a value, in which case it flags the record as corrupt.
    """
    sentinel = F.xxhash64(text).cast("string")

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & (
            F.get(parsed["pair"], 1)[_SENTINEL_FIELD] == sentinel
        )
        return F.when(is_valid, F.get(parsed["pair"], 0))

    wrapped_json = F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        F.lit('"}]}'),
    )
    wrapper_schema = (
        StructType().add("pair", ArrayType(schema)).add("damage", StringType())
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    return let(F.from_json(wrapped_json, wrapper_schema, options), unwrap_if_valid)


def _restore_raw_value(text: Column, key: str, parsed_value: Column) -> Column:
    """Restore a value's raw representation, scanning `text` only if parsing may have reformatted it."""
    maybe_reformatted = parsed_value.rlike(r'\A(?:[\[{"]|-?[0-9]++\.|0\z)')
    raw_value = let(
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0),
        lambda tokens: _extract_last_value(tokens, key),
    )
    non_string_value = let(
        raw_value, lambda value: F.when(~value.startswith('"'), value)
    )
    return F.coalesce(F.when(maybe_reformatted, non_string_value), parsed_value)


def _extract_last_value(tokens: Column, key: str) -> Column:
    """Return the raw text of a top-level key's last value, handling any nesting depth."""

    def scan_token(state: Column, token: Column) -> Column:
        last_char = F.right(token, F.lit(1))
        position = state["place"] + 1
        is_top_level = state["depth"] == 1
        is_key = is_top_level & token.rlike(rf"\A{_key_pattern(key)}{_COLON}")
        is_value_end = (
            is_top_level & last_char.isin(",", "}") & (state["end"] < state["start"])
        )
        depth_delta = (
            F.when(last_char.isin("[", "{"), 1)
            .when(last_char.isin("]", "}"), -1)
            .otherwise(0)
        )
        return F.struct(
            position.alias("place"),
            (state["depth"] + depth_delta).alias("depth"),
            F.when(is_key, position + 1).otherwise(state["start"]).alias("start"),
            F.when(is_value_end, position).otherwise(state["end"]).alias("end"),
        )

    def join_value_tokens(state: Column) -> Column:
        return F.array_join(
            F.slice(tokens, state["start"], state["end"] - state["start"]), ""
        )

    initial_state = F.expr("named_struct('place', 0, 'depth', 0, 'start', 1, 'end', 1)")
    return F.aggregate(tokens, initial_state, scan_token, join_value_tokens)


def _key_pattern(key: str) -> str:
    """Build a regex that matches a key written with literal characters or Unicode escapes."""
    return '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key) + '"'


def _deduplicate_members(members: Column) -> Column:
    keys = F.array_distinct(members["key"])
    reversed_members = F.reverse(members)
    deduplicated = F.transform(
        keys,
        lambda key: F.element_at(
            reversed_members, F.array_position(reversed_members["key"], key).cast("int")
        ),
    )
    return F.when(F.size(keys) == F.size(members), members).otherwise(deduplicated)
