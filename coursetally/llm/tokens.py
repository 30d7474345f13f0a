"""Text tokenization with a word cache in each Python worker, to avoid re-tokenizing repeated words."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coursetally.llm.tasks import (
    Batches,
    among,
    to_binary_array,
    split_batches_by_size,
    flatten_bytes,
    lengths_to_offsets,
)
from coursetally.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")

_MAX_BATCH_TEXT_BYTES = 8 << 20
_MAX_BATCH_UNCACHED_BYTES = 16 << 10
_WORDS_PER_TEXT = 128
_REMEMBERED_BYTES = 96 << 20
_BYTES_PER_WORD = 48

# Tokenizer steps that are safe to apply per word: output up to a word boundary never depends on later text.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_PRE_TOKENIZERS = [
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
]


@dataclass(frozen=True)
class Vocabulary:
    """A Hugging Face `tokenizers` definition and the end-of-document token id.

    The tokenizer adds no special tokens. A special token that appears literally in the text is
    encoded as its id (the library default) unless `specials_as_text` is set.
    """

    definition: str
    end_id: int = 0
    specials_as_text: bool = False

    @classmethod
    def from_file(cls, name: str, folder: str | None = None, **options) -> "Vocabulary":
        """Load a tokenizer definition from `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            **options
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize documents, yielding (doc ids, concatenated token ids, document offsets) per batch."""
        encoder = _get_encoder(self.definition, self.specials_as_text)
        for batch in split_batches_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            # Arrow would otherwise retain the hash tables' memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _is_wordwise(definition: dict) -> bool:
    """Check whether tokenizing word by word, with leading whitespace, matches tokenizing the whole text."""
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_component_steps(definition["normalizer"], "normalizers")
        )
        and _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
        in _WORDWISE_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]] and not token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _token_bytes(definition: dict, tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if tokenization may not preserve the exact bytes."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or definition["pre_tokenizer"]["type"] != "ByteLevel"
        or model.get("type") != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(byte not in model["vocab"] for byte in ByteLevel.alphabet())
        or any(
            token["lstrip"] or not token["content"].isascii() for token in added_tokens
        )
    ):
        return None
    vocab = tokenizer.get_vocab()
    sizes = np.zeros(max(vocab.values()) + 1, np.int32)
    sizes[[*vocab.values()]] = [*map(len, vocab)]
    return sizes


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or newline after a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
    ambiguous = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    second_last, third_last = (
        data.take(ambiguous - lookback, mode="clip") for lookback in (2, 3)
    )
    is_boundary[
        ambiguous[(second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_words(words: pa.Array) -> pa.Array:
    """Concatenate words into texts that `_find_word_boundaries` would split back into the same words."""
    data, offsets = flatten_bytes(words)
    is_text_boundary = ~among(offsets, _find_word_boundaries(data, offsets[:0]))
    is_text_boundary[::_WORDS_PER_TEXT] = True
    return to_binary_array(data, offsets[is_text_boundary])


class _WordCache:
    """A fixed-size hash table from words to token ids. Lookups compare the full word to handle collisions."""

    def __init__(self, n_bytes: int):
        n_words = n_bytes // _BYTES_PER_WORD + 1
        # Entry e stores its word at item 2e and its ids at item 2e + 1. Entry 0 is the empty-slot sentinel.
        self._entries = np.zeros(2 * n_words, np.int32)
        self._offsets = np.zeros(2 * n_words + 3, np.int32)
        self._data = np.empty(
            max(n_bytes - self._entries.nbytes - self._offsets.nbytes, 0), np.uint8
        )
        self._size = 1

    def ids_of(
        self, words: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for distinct `words`, calling `tokenize` on cache misses."""
        slots = self._slots_of(words)
        entries = self._entries[slots]
        misses = np.flatnonzero(entries == 0)
        result_indices = np.arange(len(words))
        result_indices[misses] = len(words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = tokenize(new_words)
        ids = pa.concat_arrays([self._items(2 * entries + 1), new_ids]).take(
            result_indices
        )
        self._remember(new_words, new_ids, slots[misses])
        return ids

    def _items(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), 2 * self._size, buffers).take(indices)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Find each word's slot by linear probing, stopping at the first matching or empty slot."""
        data, offsets = flatten_bytes(words)
        hashes = Words(
            data, offsets[:-1], offsets[1:], np.array([0, len(words)])
        ).hashes()
        slots = (hashes % len(self._entries)).astype(np.int64)
        pending = np.arange(len(words))
        while len(pending):
            entries = self._entries[slots[pending]]
            is_mismatch = pc.not_equal(self._items(2 * entries), words.take(pending))
            pending = pending[
                is_mismatch.to_numpy(zero_copy_only=False) & (entries > 0)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._entries)
        return slots

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        """Cache as many words as fit. On a slot collision, one is kept and the rest are retried when next seen."""
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = flatten_bytes(
            pa.concat_arrays([words, ids]).take(interleaved_indices)
        )
        if self._room_for(offsets) < len(words):
            # Frequent words tend to be cached first, so evict the newest half of the entries.
            self._size = (self._size + 1) // 2
            self._entries[self._entries >= self._size] = 0
        count = self._room_for(offsets)
        first_item = 2 * self._size
        offsets = offsets[: 2 * count + 1]
        used_bytes = self._offsets[first_item]
        self._data[used_bytes : used_bytes + offsets[-1]] = data[: offsets[-1]]
        self._offsets[first_item : first_item + len(offsets)] = used_bytes + offsets
        self._entries[slots[:count]] = self._size + np.arange(count)
        self._size += count

    def _room_for(self, offsets: np.ndarray) -> int:
        """Return how many of the entries with these item offsets fit in the remaining capacity."""
        free_bytes = len(self._data) - self._offsets[2 * self._size]
        free_entries = len(self._offsets) // 2 - self._size
        return min(
            int(np.searchsorted(offsets[2::2], free_bytes, "right")), free_entries
        )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word, up to a fixed memory limit."""

    def __init__(self, definition: str, specials_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        parsed = json.loads(definition)
        self._wordwise = _is_wordwise(parsed)
        self._token_bytes = (
            _token_bytes(parsed, self._tokenizer) if self._wordwise else None
        )
        self._cache = _WordCache(_REMEMBERED_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._wordwise
            else np.unique(offsets)
        )
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids, id_offsets = flatten_bytes(
            self._cache.ids_of(words.dictionary, self._tokenize).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"word": words})], "word", _MAX_BATCH_UNCACHED_BYTES
        )
        return pa.concat_arrays(
            [words[:0], *(self._tokenize_some(batch["word"]) for batch in batches)]
        )

    def _tokenize_some(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating them to reduce per-text overhead if the ids can be split by word."""
        if self._token_bytes is None:
            return to_binary_array(*self._encode_plainly(words))
        ids, _ = self._encode_plainly(_concat_words(words))
        _, word_offsets = flatten_bytes(words)
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )

    def _encode_plainly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
            [*map(len, ids)]
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)
