import json
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coursetally.llm import tokens
from coursetally.llm.tokens import Vocabulary

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0   　́'.-1aBΣéß漢の\U0001f600",
    *("  ", "'s", "word", "<|endoftext|>"),
]


def encode_with_vocabulary(vocabulary, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids[start:end].tolist()
        for _, ids, offsets in vocabulary.encode([batch])
        for start, end in zip(offsets, offsets[1:])
    ]


def reference_encode(tokenizer, texts):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_reference_tokenizer(name, specials_as_text):
    vocabulary = Vocabulary.from_file(name, specials_as_text=specials_as_text)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = specials_as_text

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        assert encode_with_vocabulary(vocabulary, texts) == reference_encode(
            tokenizer, texts
        )

    assert_encodings_match()


def test_encoding_matches_reference_with_cache_eviction_and_unrecognized_normalizer(
    monkeypatch,
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 60)
    definition = json.loads(Vocabulary.from_file("byte_bpe_50k.json").definition)
    cross_word_normalizer = {
        "type": "Replace",
        "pattern": {"String": "b c"},
        "content": "x",
    }
    for normalizer in (None, cross_word_normalizer):
        config_json = json.dumps(definition | {"normalizer": normalizer})
        for texts in (["a b c d e f g h"], ["h g b c q", "a"]):
            assert encode_with_vocabulary(
                Vocabulary(config_json), texts
            ) == reference_encode(Tokenizer.from_str(config_json), texts)


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    definition = Vocabulary.from_file("byte_bpe_50k.json").definition
    encoder = tokens._Encoder(definition, specials_as_text=False)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    text = " ".join(f"wörd{number}," for number in range(5000))
    ids, _ = encoder.encode(pa.array([text]))
    assert [[*ids, 0]] == reference_encode(Tokenizer.from_str(definition), [text])
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 100
    )


def test_token_ids_stay_aligned_with_words_when_tokenization_is_lossy():
    definition = json.loads(Vocabulary.from_file("byte_bpe_50k.json").definition)
    vocab_without_nul = {
        token: token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token != "Ā"
    }
    for override in (
        {
            "added_tokens": [
                token | {"lstrip": True} for token in definition["added_tokens"]
            ]
        },
        {"model": definition["model"] | {"vocab": vocab_without_nul}},
    ):
        config_json = json.dumps(definition | override)
        texts = ["a   <|endoftext|> b c\0\0\0 d e", "a e d b"]
        assert encode_with_vocabulary(
            Vocabulary(config_json), texts
        ) == reference_encode(Tokenizer.from_str(config_json), texts)


@pytest.mark.parametrize("n_bytes", [0, 500, 50_000])
def test_word_cache_handles_hash_collisions(monkeypatch, n_bytes):
    monkeypatch.setattr(
        tokens.Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    cache = tokens._WordCache(n_bytes)
    mock_encode = Mock(
        wraps=lambda words: pa.array(
            [word * 2 for word in words.to_pylist()], pa.binary()
        )
    )
    for batch_index in range(40):
        words = [b"w" * (1 + (batch_index + offset) % 20) for offset in range(8)]
        assert cache.ids_of(pa.array(words), mock_encode).to_pylist() == [
            word * 2 for word in words
        ]
    assert (len(mock_encode.call_args.args[0]) == 0) == (n_bytes == 50_000)
